-- uses: raw_text, staged, typed
SELECT *, cancellations / sum(cancellations) OVER (PARTITION BY carrier_id, month_start)
    AS reason_share
FROM (
    SELECT carrier_id, date_trunc('month', flight_date)::DATE AS month_start,
        CASE source.cancellation_code
            WHEN 'A' THEN 'carrier' WHEN 'B' THEN 'weather' WHEN 'C' THEN 'nas'
            WHEN 'D' THEN 'security' ELSE 'unknown'
        END AS reason,
        count(DISTINCT flight_key) AS cancellations
    FROM typed
    WHERE cancelled AND carrier_id IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY ALL
)
