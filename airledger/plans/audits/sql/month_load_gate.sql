-- uses: raw_text, staged, typed
WITH dated AS (
    SELECT *, date_trunc('month', flight_date)::DATE AS month_start,
        count(*) OVER (PARTITION BY month_start, flight_key) AS holders
    FROM typed
    WHERE flight_date IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM dated
),
counts AS (
    SELECT month_start, count(flight_key) AS staged_rows,
        count(flight_key) FILTER (carrier_id + origin_airport_id + dest_airport_id IS NULL)
            AS missing_key_rows,
        count(*) FILTER (length(tail_number) > 10) AS long_tail_rows,
        count(DISTINCT flight_key) FILTER (holders > 1) AS repeated_keys,
        (SELECT count(*) FROM fact_flight WHERE date_trunc('month', flight_date) = month_start)
            AS loaded_rows,
        CASE
            WHEN staged_rows = 0 THEN 'no_rows'
            WHEN missing_key_rows + long_tail_rows + repeated_keys > 0 THEN 'fail'
            ELSE 'load'
        END AS forced_verdict
    FROM months LEFT JOIN dated USING (month_start)
    GROUP BY month_start
)
SELECT * EXCLUDE (forced_verdict),
    if(staged_rows > 0 AND loaded_rows > 0, 'skip', forced_verdict) AS verdict, forced_verdict
FROM counts
