-- uses: raw_text, staged, typed
SELECT flight_key, min(flight_date) AS first_flight_date, count(*) AS staged_rows,
    any_value(versions) AS versions, flight_key IN (SELECT flight_key FROM fact_flight) AS in_fact,
    count(DISTINCT (flight_date, carrier_id, flight_number, origin_airport_id, scheduled_hhmm)) > 1
        AS collision
FROM typed JOIN (
    SELECT flight_key, count(*) AS versions
    FROM (SELECT DISTINCT * FROM fact_shaped WHERE flight_date IS NOT NULL)
    GROUP BY flight_key
) USING (flight_key)
WHERE flight_date IS NOT NULL
GROUP BY flight_key
HAVING count(*) > 1 OR flight_key IN (SELECT flight_key FROM fact_flight)
