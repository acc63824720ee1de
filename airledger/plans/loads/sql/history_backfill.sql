-- uses: line_fields, line_text, staged, typed
WITH dated AS (
    SELECT flight_key, fit, flight AS version, date_trunc('month', flight_date)::DATE AS month_start
    FROM fact_shaped AS flight
),
judged AS (
    SELECT month_start, flight_key, CASE
        WHEN month_start IN (SELECT date_trunc('month', flight_date)
            FROM fact_flight) THEN 'skipped'
        WHEN NOT fit OR count(DISTINCT version) OVER same_key > 1 THEN 'quarantined'
        WHEN row_number() OVER same_key > 1 THEN 'repeated'
        ELSE 'loaded'
    END AS outcome
    FROM dated
    WINDOW same_key AS (PARTITION BY flight_key, fit)
)
SELECT month_start, count(*) AS staged_rows,
    count(*) FILTER (outcome = 'skipped') AS skipped_rows,
    count(*) FILTER (outcome = 'quarantined') AS quarantined_rows,
    count(*) FILTER (outcome = 'repeated') AS repeated_rows,
    count(*) FILTER (outcome = 'loaded') AS loaded_rows,
    coalesce(bit_xor(flight_key) FILTER (outcome = 'loaded'), 0) AS key_xor
FROM judged
GROUP BY month_start
