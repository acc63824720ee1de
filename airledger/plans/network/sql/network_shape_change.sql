-- uses: flags
WITH shares AS (
    SELECT month_start, origin_airport_id, dest_airport_id,
        count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS now
    FROM flags
    WHERE NOT cancelled
    GROUP BY month_start, origin_airport_id, dest_airport_id
),
shifted AS (
    SELECT (month_start + INTERVAL 1 YEAR)::DATE AS month_start, origin_airport_id, dest_airport_id,
        now AS earlier
    FROM shares
)
SELECT month_start, count(now + earlier) AS kept_routes, count(now) - kept_routes AS opened_routes,
    count(earlier) - kept_routes AS closed_routes, kept_routes / count(*) AS route_similarity,
    sum(least(coalesce(now, 0), coalesce(earlier, 0))) AS traffic_overlap
FROM shares FULL JOIN shifted USING (month_start, origin_airport_id, dest_airport_id)
GROUP BY month_start
HAVING count(now) > 0 AND count(earlier) > 0
