-- uses: raw_text, staged, typed
SELECT count(*) AS staged_rows, count(DISTINCT source.origin) AS origin_codes,
    count(DISTINCT source.origin_airport_id) AS origin_ids,
    count(DISTINCT source.origin_airport_seq_id) AS origin_seq_ids,
    count(DISTINCT source.origin_city_market_id) AS origin_markets,
    count(DISTINCT source.dest_airport_id) AS dest_ids,
    count(DISTINCT source.dest_airport_seq_id) AS dest_seq_ids,
    min(flight_number) AS min_flight_number, max(flight_number) AS max_flight_number
FROM typed
