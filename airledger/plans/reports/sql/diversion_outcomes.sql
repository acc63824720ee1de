SELECT dest_airport_id, count(*) AS diverted_flights, count(*) FILTER (div_reached_dest) AS reached,
    count(*) FILTER (NOT div_reached_dest) AS not_reached,
    count(*) - count(div_reached_dest) AS outcome_unknown,
    count(*) FILTER (div_airport_landings IN (2, 3, 4, 5)) AS multi_stop,
    avg(div_arr_delay) FILTER (div_reached_dest) AS mean_arr_delay,
    avg(div_actual_elapsed_time::INT - crs_elapsed_time) FILTER (div_reached_dest)
        AS mean_extra_minutes,
    avg(div_distance) FILTER (NOT div_reached_dest) AS mean_miles_short
FROM fact_flight
WHERE diverted
GROUP BY dest_airport_id
