-- uses: raw_text, staged
SELECT cancelled, cancellation_code, count(*) AS staged_rows,
    (sum(count(*)) OVER (PARTITION BY cancelled))::BIGINT AS flag_rows,
    if(cancelled = '1.00', cancellation_code IS NOT NULL, cancellation_code IS NULL) AS consistent
FROM staged
GROUP BY cancelled, cancellation_code
