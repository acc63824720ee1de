SELECT origin_airport_id, measure, iata, count(*) AS flights, min(delay) AS min_delay,
    quantile_cont(delay::DOUBLE, 0.25) AS q1, quantile_cont(delay::DOUBLE, 0.5) AS median_delay,
    quantile_cont(delay::DOUBLE, 0.75) AS q3, max(delay) AS max_delay, avg(delay) AS mean_delay
FROM (UNPIVOT fact_flight ON dep_delay, arr_delay INTO NAME measure VALUE delay)
LEFT JOIN dim_airport ON airport_id = origin_airport_id
WHERE NOT cancelled
GROUP BY ALL
