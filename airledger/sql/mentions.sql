mentions AS (
    SELECT flight_date, origin_airport_id AS airport_id, source.origin AS iata,
        source.origin_airport_seq_id AS seq_id, source.origin_city_market_id AS market_id,
        source.origin_city_name AS city_name, source.origin_state AS state_code,
        source.origin_state_fips AS state_fips, source.origin_state_name AS state_name,
        source.origin_wac AS wac
    FROM typed
    UNION ALL
    SELECT flight_date, dest_airport_id, source.dest, source.dest_airport_seq_id,
        source.dest_city_market_id, source.dest_city_name, source.dest_state,
        source.dest_state_fips, source.dest_state_name, source.dest_wac
    FROM typed
)
