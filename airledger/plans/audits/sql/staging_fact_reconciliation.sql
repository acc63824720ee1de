-- uses: raw_text, staged, typed
WITH dated AS (SELECT * EXCLUDE (fit) FROM fact_shaped WHERE flight_date IS NOT NULL),
delivered_keys AS (
    SELECT date_trunc('month', flight_date)::DATE AS month_start, flight_key, count(*) AS copies
    FROM dated
    GROUP BY ALL
),
loaded_keys AS (
    SELECT date_trunc('month', flight_date)::DATE AS month_start, flight_key, true AS loaded
    FROM fact_flight
),
changed_keys AS (
    SELECT DISTINCT date_trunc('month', flight_date)::DATE AS month_start, flight_key,
        true AS changed
    FROM (FROM dated EXCEPT FROM fact_flight)
)
SELECT month_start, coalesce(sum(copies), 0)::BIGINT AS staged_rows, count(copies) AS staged_keys,
    count(loaded) AS fact_rows, count(*) FILTER (loaded IS NULL) AS staged_only_keys,
    count(*) FILTER (copies IS NULL) AS fact_only_keys,
    count(copies) FILTER (loaded) AS shared_keys,
    count(changed) FILTER (loaded) AS changed_keys
FROM delivered_keys
FULL JOIN loaded_keys USING (month_start, flight_key)
LEFT JOIN changed_keys USING (month_start, flight_key)
GROUP BY month_start
