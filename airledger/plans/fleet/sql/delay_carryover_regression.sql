-- uses: legs
WITH samples AS (
    SELECT carrier_id, dep_delay::HUGEINT AS y, greatest(previous.arr_delay, 0)::HUGEINT AS u,
        sched_dep_time::HUGEINT - previous.sched_arr_time AS v
    FROM legs
    WHERE previous.flight_date = flight_date AND previous.dest_airport_id = origin_airport_id
        AND y IS NOT NULL AND previous.arr_delay IS NOT NULL AND v >= 0
),
moments AS (
    SELECT carrier_id, count(*) AS n, avg(y) AS mean_y, avg(u) AS mean_u, avg(v) AS mean_v,
        n * sum(u * u) - sum(u) * sum(u) AS uu, n * sum(v * v) - sum(v) * sum(v) AS vv,
        n * sum(u * v) - sum(u) * sum(v) AS uv, n * sum(y * y) - sum(y) * sum(y) AS yy,
        n * sum(u * y) - sum(u) * sum(y) AS uy, n * sum(v * y) - sum(v) * sum(y) AS vy
    FROM samples
    GROUP BY carrier_id
),
slopes AS (
    SELECT *, (uy * vv - vy * uv) / nullif(uu * vv - uv * uv, 0) AS carryover,
        (vy * uu - uy * uv) / nullif(uu * vv - uv * uv, 0) AS ground_time_effect
    FROM moments
)
SELECT carrier_id, n AS samples,
    mean_y - carryover * mean_u - ground_time_effect * mean_v AS intercept, carryover,
    ground_time_effect, (carryover * uy + ground_time_effect * vy) / nullif(yy, 0) AS r_squared
FROM slopes
