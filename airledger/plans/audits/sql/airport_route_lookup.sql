-- uses: raw_text, staged, typed
SELECT DISTINCT source.origin, origin_airport_id, source.dest, dest_airport_id
FROM typed
WHERE 61234 IN (origin_airport_id, dest_airport_id)
