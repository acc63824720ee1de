-- uses: quarantined_text, typed
SELECT source.quarantine_id::BIGINT AS quarantine_id,
    CASE
        WHEN source.readable = 'false' THEN 'unreadable'
        WHEN NOT fit THEN 'unfit'
        WHEN flight_key IN (SELECT flight_key FROM fact_flight) THEN 'already_loaded'
        WHEN row_number() OVER (PARTITION BY flight_key,
            fit ORDER BY source.quarantine_id::BIGINT) > 1
            THEN 'repeat'
        ELSE 'replayed'
    END AS outcome,
    if(source.readable = 'true', flight_key, NULL) AS flight_key,
    flight_date, wheels_off_time, wheels_on_time
FROM typed
