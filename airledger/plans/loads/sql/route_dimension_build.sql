WITH usual AS (
    SELECT origin_airport_id, dest_airport_id, distance
    FROM fact_flight
    WHERE distance IS NOT NULL
    GROUP BY origin_airport_id, dest_airport_id, distance
    QUALIFY 1 = row_number() OVER (
        PARTITION BY origin_airport_id, dest_airport_id ORDER BY count(*) DESC, distance
    )
)
SELECT origin_airport_id, dest_airport_id,
    origin_airport_id * 4294967296 + (dest_airport_id & 4294967295) AS route_key,
    origin.iata || '-' || dest.iata AS route_name, count(*) AS flights,
    count(DISTINCT carrier_id) AS carriers, min(flight_date) AS first_flight_date,
    max(flight_date) AS last_flight_date, usual.distance
FROM fact_flight
LEFT JOIN usual USING (origin_airport_id, dest_airport_id)
LEFT JOIN dim_airport AS origin ON origin.airport_id = origin_airport_id
LEFT JOIN dim_airport AS dest ON dest.airport_id = dest_airport_id
GROUP BY ALL
