WITH groups AS (
    SELECT if(grouping(dest_airport_id) = 1, 'airport', 'route') AS level, origin_airport_id,
        dest_airport_id, count(*) AS flown, sum(greatest(arr_delay, 0))::BIGINT AS delay_minutes
    FROM fact_flight
    WHERE NOT cancelled
    GROUP BY origin_airport_id, ROLLUP (dest_airport_id)
)
SELECT level, row_number() OVER ranked AS rank_no, * EXCLUDE (level),
    sum(delay_minutes) OVER ranked / nullif(sum(delay_minutes) OVER (PARTITION BY level), 0)
        AS cumulative_delay_share,
    sum(flown) OVER ranked / sum(flown) OVER (PARTITION BY level) AS cumulative_flight_share
FROM groups
WINDOW ranked AS (PARTITION BY level ORDER BY delay_minutes DESC, origin_airport_id,
    dest_airport_id)
