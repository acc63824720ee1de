-- uses: legs
WITH linked AS (
    SELECT *, coalesce(late_aircraft_delay > 0 AND previous.dest_airport_id = origin_airport_id
            AND flight_date - previous.flight_date <= 1, false) AS follows,
        CASE greatest(carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay,
            0)
            WHEN 0 THEN 'unknown' WHEN carrier_delay THEN 'carrier'
            WHEN weather_delay THEN 'weather'
            WHEN nas_delay THEN 'nas' WHEN security_delay THEN 'security' ELSE 'late_aircraft'
        END AS cause
    FROM legs
),
chained AS (
    SELECT *, sum((NOT follows)::INT) OVER (PARTITION BY tail_number ORDER BY leg_no) AS chain
    FROM linked
)
SELECT arg_min(flight_key, leg_no) AS root_flight_key, tail_number,
    arg_min(origin_airport_id, leg_no) AS root_airport_id, arg_min(cause, leg_no) AS root_cause,
    count(*) FILTER (follows) AS followers,
    (sum(late_aircraft_delay) FILTER (follows))::BIGINT AS propagated_minutes,
    arg_max(dest_airport_id, leg_no) AS last_airport_id
FROM chained
GROUP BY tail_number, chain
HAVING followers > 0
