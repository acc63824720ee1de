-- uses: legs
WITH numbered AS (
    SELECT tail_number, sum((previous.dest_airport_id IS DISTINCT FROM origin_airport_id)::INT)
        OVER (PARTITION BY tail_number ORDER BY leg_no) AS run_no
    FROM legs
),
hops AS (
    SELECT tail_number, max(length)::INT AS longest,
        ((200 * sum(length) + count(*)) // (2 * count(*)))::BIGINT * 0.01 AS mean
    FROM (SELECT tail_number, run_no, count(*) AS length FROM numbered GROUP BY ALL)
    GROUP BY tail_number
)
SELECT tail_number, coalesce(longest, max_continuous_hops) AS max_continuous_hops,
    coalesce(mean, avg_continuous_hops)::DECIMAL(10, 2) AS avg_continuous_hops
FROM dim_airframe LEFT JOIN hops USING (tail_number)
