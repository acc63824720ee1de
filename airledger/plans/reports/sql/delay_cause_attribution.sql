-- uses: flags, causes
SELECT carrier_id, month_start, cause, sum(cause_minutes)::BIGINT AS minutes,
    count(*) FILTER (cause_minutes > 0) AS affected_flights,
    minutes / nullif(sum(sum(cause_minutes)) OVER (PARTITION BY carrier_id, month_start), 0)
        AS minutes_share
FROM causes
GROUP BY carrier_id, month_start, cause
