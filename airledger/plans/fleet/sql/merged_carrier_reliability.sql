-- uses: flags
WITH RECURSIVE links AS (
    SELECT bought.carrier_id,
        first(buyer.carrier_id ORDER BY buyer.active_through NULLS LAST, buyer.carrier_id)
            AS successor
    FROM dim_carrier AS bought JOIN dim_carrier AS buyer ON buyer.iata = bought.merged_into
    WHERE bought.active_through IS NOT NULL
        AND (buyer.active_through IS NULL OR buyer.active_through > bought.active_through)
    GROUP BY ALL
),
chains AS (
    SELECT carrier_id, successor AS reached, 1 AS steps FROM links
    UNION ALL
    SELECT chains.carrier_id, successor,
        steps + 1 FROM chains JOIN links ON links.carrier_id = reached
),
flights AS (
    SELECT *, coalesce(survivor, carrier_id) AS surviving_carrier_id
    FROM flags
    LEFT JOIN (SELECT carrier_id, arg_max(reached, steps) AS survivor FROM chains GROUP BY ALL)
        USING (carrier_id)
)
SELECT surviving_carrier_id, yr, airline_name,
    count(DISTINCT flights.carrier_id) AS member_carriers, count(*) AS flights,
    avg(is_cancelled) AS cancellation_rate, avg(arr_on_time) AS on_time_arr_rate
FROM flights LEFT JOIN dim_carrier ON dim_carrier.carrier_id = surviving_carrier_id
GROUP BY ALL
