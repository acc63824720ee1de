-- uses: flags
WITH rates AS (
    SELECT yr, carrier_id, count(*) AS flown, avg(dep_on_time) AS on_time_dep_rate,
        avg(usual) AS expected_rate, round(on_time_dep_rate - expected_rate, 12) AS gap
    FROM (
        SELECT *, avg(dep_on_time) OVER (PARTITION BY origin_airport_id, month_start) AS usual
        FROM flags
        WHERE NOT cancelled
    )
    GROUP BY yr, carrier_id
)
SELECT *, (rank() OVER (PARTITION BY yr ORDER BY on_time_dep_rate))::INT AS plain_rank,
    (rank() OVER (PARTITION BY yr ORDER BY gap))::INT AS adjusted_rank
FROM rates
