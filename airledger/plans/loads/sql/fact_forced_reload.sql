-- uses: raw_text, staged, typed
WITH batch AS (SELECT * FROM fact_shaped
    WHERE date_trunc('month', flight_date) = DATE '2005-12-01'),
verdict AS (
    SELECT coalesce(bool_and(fit), false) AND count(*) = count(DISTINCT flight_key) FROM batch
),
flights AS (
    SELECT * FROM fact_flight
    WHERE date_trunc('month', flight_date) <> DATE '2005-12-01' OR NOT (FROM verdict)
    UNION ALL
    SELECT * EXCLUDE (fit) FROM batch WHERE (FROM verdict)
)
SELECT flight_date, count(*) AS flights, count(*) FILTER (cancelled) AS cancelled_flights,
    sum(arr_delay)::BIGINT AS arr_delay_minutes, bit_xor(flight_key) AS key_xor
FROM flights
GROUP BY flight_date
