-- uses: raw_text, staged, typed
WITH batch AS (SELECT * FROM fact_shaped
    WHERE date_trunc('month', flight_date) = DATE '2006-01-01'),
loaded AS (SELECT * FROM fact_flight WHERE date_trunc('month', flight_date) = DATE '2006-01-01')
SELECT * FROM loaded
UNION ALL
SELECT * EXCLUDE (fit) FROM batch
WHERE NOT EXISTS (FROM loaded)
    AND (SELECT bool_and(fit) AND count(*) = count(DISTINCT flight_key) FROM batch)
