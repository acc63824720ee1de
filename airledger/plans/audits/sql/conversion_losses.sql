-- uses: raw_text, staged, typed
WITH cells AS (
    UNPIVOT (
        SELECT to_json(source) AS texts,
            COLUMNS(* EXCLUDE (flight_key, source, scheduled_hhmm, fit)) IS NULL AS "\0"
        FROM typed
    ) ON COLUMNS(* EXCLUDE texts) INTO NAME fact_column VALUE is_null
)
SELECT column_name, text, count(*) AS lost_rows
FROM (
    SELECT
        CASE fact_column
            WHEN 'carrier_id' THEN 'dot_id_reporting_airline'
            WHEN 'flight_number' THEN 'flight_number_reporting_airline'
            WHEN 'sched_dep_time' THEN 'crs_dep_time'
            WHEN 'sched_arr_time' THEN 'crs_arr_time'
            WHEN 'wheels_off_time' THEN 'wheels_off'
            WHEN 'wheels_on_time' THEN 'wheels_on'
            ELSE fact_column
        END AS column_name,
        texts ->> column_name AS text
    FROM cells
    WHERE is_null
)
WHERE text IS NOT NULL
GROUP BY ALL
