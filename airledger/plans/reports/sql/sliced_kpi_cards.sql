-- uses: flags
WITH cards AS (
    FROM (
        SELECT flags.yr, state_name AS dest_state_name, is_weekend, count(*)::DOUBLE AS flights,
            sum(is_cancelled)::DOUBLE AS cancelled_flights,
            sum(is_diverted)::DOUBLE AS diverted_flights,
            avg(is_cancelled) AS cancellation_rate, avg(is_diverted) AS diversion_rate,
            avg(dep_on_time) AS on_time_dep_rate, avg(arr_on_time) AS on_time_arr_rate
        FROM flags
        LEFT JOIN dim_date USING (flight_date)
        LEFT JOIN dim_airport ON dest_airport_id = airport_id
        GROUP BY ALL
    ) UNPIVOT INCLUDE NULLS (cy FOR kpi IN (COLUMNS('flights|rate')))
)
SELECT now.*, prior.cy AS py, (now.cy - prior.cy) / nullif(prior.cy, 0) AS yoy
FROM cards AS now
LEFT JOIN cards AS prior ON prior.yr = now.yr - 1 AND prior.kpi = now.kpi
    AND prior.dest_state_name IS NOT DISTINCT FROM now.dest_state_name
    AND prior.is_weekend IS NOT DISTINCT FROM now.is_weekend
