-- uses: line_fields, line_text, staged, typed
SELECT * EXCLUDE (source, scheduled_hhmm, fit), source.file_name, source.line_no::BIGINT AS line_no,
    count(*) OVER (PARTITION BY flight_key) AS deliveries
FROM typed
WHERE fit
QUALIFY 1 = row_number() OVER (
    PARTITION BY flight_key ORDER BY source.file_name DESC, source.line_no::BIGINT DESC
)
