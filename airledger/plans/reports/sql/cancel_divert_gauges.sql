-- uses: flags
SELECT yr, quarter(flight_date)::INT AS qtr, state_name, count(*) AS flights,
    sum(is_cancelled)::BIGINT AS cancelled_flights, sum(is_diverted)::BIGINT AS diverted_flights,
    avg(is_cancelled) AS cancellation_rate, avg(is_diverted) AS diversion_rate
FROM flags LEFT JOIN dim_airport ON airport_id = origin_airport_id
GROUP BY ALL
