WITH departures AS (
    SELECT f.*, flight_date + to_minutes(sched_dep_time::INT - utc_offset_minutes) AS departure
    FROM fact_flight f
    ASOF LEFT JOIN airport_utc_offsets
        ON origin_airport_id = airport_id AND flight_date >= valid_from
), candidates AS (
    SELECT flight_key, day, day + to_minutes(sched_arr_time::INT - utc_offset_minutes) AS arrival
    FROM (SELECT *, flight_date + unnest([-1, 0, 1, 2]) AS day FROM departures)
    ASOF JOIN airport_utc_offsets ON dest_airport_id = airport_id AND day >= valid_from
    WHERE arrival > departure
    QUALIFY row_number() OVER (PARTITION BY flight_key ORDER BY arrival, day) = 1
)
SELECT flight_key, departure AS sched_dep_utc, arrival AS sched_arr_utc, day AS arrival_date,
    date_diff('minute', departure, arrival)::INT AS sched_minutes,
    sched_minutes - crs_elapsed_time AS elapsed_mismatch,
    if(NOT cancelled, departure + to_minutes(dep_delay), NULL) AS actual_dep_utc,
    if(NOT cancelled, arrival + to_minutes(arr_delay), NULL) AS actual_arr_utc
FROM departures LEFT JOIN candidates USING (flight_key)
