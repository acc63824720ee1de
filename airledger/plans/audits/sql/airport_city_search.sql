-- uses: raw_text, staged
SELECT DISTINCT origin, origin_airport_id, origin_airport_seq_id, origin_city_market_id,
    origin_city_name
FROM staged
WHERE contains(translate(origin_city_name, 'PORT', 'port'), 'port')
