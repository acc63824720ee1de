-- uses: legs
SELECT airport_id, carrier_id, count(*) AS turnarounds, min(minutes) AS min_minutes,
    avg(minutes) AS mean_minutes, median(minutes::DOUBLE) AS median_minutes,
    count(*) FILTER (arr_delay > minutes) AS overrun_turnarounds
FROM (
    SELECT dest_airport_id AS airport_id, following.carrier_id, arr_delay,
        following.sched_dep_time::INT - sched_arr_time AS minutes
    FROM legs
    WHERE following.flight_date = flight_date AND following.origin_airport_id = dest_airport_id
)
WHERE minutes >= 0
GROUP BY ALL
