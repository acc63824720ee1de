-- uses: flags
WITH counts AS (SELECT carrier_id, month_start, count(*) AS now FROM flags GROUP BY ALL),
shifted AS (
    SELECT carrier_id, (month_start + INTERVAL 1 YEAR)::DATE AS month_start, now AS flights_py
    FROM counts
)
SELECT carrier_id, month_start, coalesce(now, 0) AS flights_cy, flights_py,
    (flights_cy - flights_py) / flights_py AS flights_yoy
FROM counts FULL JOIN shifted USING (carrier_id, month_start)
WHERE month_start <= (SELECT max(flight_date) FROM fact_flight)
