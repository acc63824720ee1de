WITH timed AS (
    SELECT flight_key, tail_number, origin_airport_id, dest_airport_id,
        flight_date + to_minutes(sched_dep_time::INT - utc_offset_minutes) AS departure,
        departure + to_minutes(crs_elapsed_time) AS arrival
    FROM fact_flight
    ASOF JOIN airport_utc_offsets ON airport_id = origin_airport_id AND flight_date >= valid_from
    WHERE tail_number IS NOT NULL AND NOT cancelled AND sched_dep_time IS NOT NULL
),
paired AS (
    SELECT *, lead(timed) OVER (PARTITION BY tail_number ORDER BY departure, flight_key)
        AS following
    FROM timed
)
SELECT flight_key, tail_number, dest_airport_id AS turnaround_airport_id,
    following.flight_key AS next_flight_key, arrival AS arrival_utc,
    following.departure AS next_departure_utc,
    date_diff('minute', arrival, following.departure) AS turnaround_minutes
FROM paired
WHERE following.origin_airport_id = dest_airport_id
