-- uses: raw_text, staged, typed
WITH flights AS (
    SELECT 'raw_flights' AS source_table, * EXCLUDE (fit) FROM fact_shaped
    UNION ALL
    SELECT 'fact_flight', * FROM fact_flight
),
missing (source_table, column_name, missing_value) AS (
    SELECT source_table, 'flight_date', flight_date::VARCHAR
    FROM flights ANTI JOIN dim_date USING (flight_date)
    UNION ALL
    SELECT source_table, 'carrier_id', carrier_id::VARCHAR
    FROM flights ANTI JOIN dim_carrier USING (carrier_id)
    UNION ALL
    SELECT source_table, 'origin_airport_id', origin_airport_id::VARCHAR
    FROM flights ANTI JOIN dim_airport ON airport_id = origin_airport_id
    UNION ALL
    SELECT source_table, 'dest_airport_id', dest_airport_id::VARCHAR
    FROM flights ANTI JOIN dim_airport ON airport_id = dest_airport_id
    UNION ALL
    SELECT source_table, 'tail_number', tail_number
    FROM flights ANTI JOIN dim_airframe USING (tail_number)
)
SELECT *, count(*) AS orphan_rows, column_name <> 'tail_number' AS blocks_load
FROM missing
WHERE missing_value IS NOT NULL
GROUP BY ALL
