SELECT carrier_id, origin_airport_id, count(DISTINCT tail_number) AS airframes,
    string_agg(DISTINCT tail_number, ', ' ORDER BY tail_number) AS tail_numbers,
    (sum(count(DISTINCT tail_number)) OVER (PARTITION BY carrier_id))::BIGINT AS carrier_pairings
FROM fact_flight
GROUP BY carrier_id, origin_airport_id
