WITH flights AS (SELECT * FROM fact_flight WHERE NOT cancelled AND dep_delay IS NOT NULL),
congestion AS (
    SELECT origin_airport_id AS airport_id, flight_date AS day, sum(dep_delay) / count(*) AS level
    FROM flights
    GROUP BY ALL
)
SELECT origin_airport_id, dest_airport_id, count(*) AS day_count,
    avg(here.level) AS origin_congestion, avg(there.level) AS dest_congestion,
    if(count(DISTINCT here.level) > 1 AND count(DISTINCT there.level) > 1,
        corr(here.level, there.level), NULL) AS correlation
FROM (SELECT DISTINCT origin_airport_id, dest_airport_id, flight_date FROM flights)
JOIN congestion AS here ON here.airport_id = origin_airport_id AND here.day = flight_date
JOIN congestion AS there ON there.airport_id = dest_airport_id AND there.day = flight_date
WHERE origin_airport_id <> dest_airport_id
GROUP BY origin_airport_id, dest_airport_id
HAVING count(*) >= 3
