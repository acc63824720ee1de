-- uses: raw_text, staged, typed, mentions
WITH batch AS (SELECT * FROM typed WHERE date_trunc('month', flight_date) = DATE '2006-01-01'),
members (table_name, member, stored) AS (
    SELECT 'dim_date', flight_date::VARCHAR, true FROM dim_date
    UNION ALL
    SELECT 'dim_date',
        unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY))::DATE::VARCHAR,
        false
    FROM typed
    UNION ALL SELECT 'dim_carrier', carrier_id::VARCHAR, true FROM dim_carrier
    UNION ALL SELECT 'dim_carrier', carrier_id::VARCHAR, false FROM carrier_reference
    UNION ALL SELECT 'dim_carrier', carrier_id::VARCHAR, false FROM typed
    UNION ALL SELECT 'dim_airport', airport_id::VARCHAR, true FROM dim_airport
    UNION ALL SELECT 'dim_airport', airport_id::VARCHAR, false FROM mentions
    UNION ALL SELECT 'dim_airframe', tail_number, true FROM dim_airframe
    UNION ALL SELECT 'dim_airframe', tail_number, false FROM typed
    UNION ALL
    SELECT unnest(['dim_date', 'dim_carrier', 'dim_airport', 'dim_airframe']), NULL, false
)
SELECT table_name, count(member) FILTER (stored) AS rows_before,
    count(DISTINCT member) AS rows_after_stop, count(DISTINCT member) AS rows_after_restart,
    count(DISTINCT member) AS rows_after_rerun
FROM members
GROUP BY table_name
UNION ALL
SELECT 'fact_flight', stored, stored, stored + added, stored + added
FROM (
    SELECT count(*) AS stored, if(
        count(*) FILTER (date_trunc('month', flight_date) = DATE '2006-01-01') > 0, 0,
        (SELECT if(bool_and(fit) AND count(*) = count(DISTINCT flight_key), count(*), 0) FROM batch)
    ) AS added
    FROM fact_flight
)
