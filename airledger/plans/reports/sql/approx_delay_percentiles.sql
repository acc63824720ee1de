WITH groups AS (
    SELECT origin_airport_id, year(flight_date)::INT AS yr, count(*) AS n,
        list(arr_delay ORDER BY arr_delay) AS delays
    FROM fact_flight
    WHERE NOT cancelled AND arr_delay IS NOT NULL
    GROUP BY ALL
)
SELECT origin_airport_id, yr, n AS flights, delays[1] AS min_delay,
    delays[(25 * n + 99) // 100] AS p25, delays[(50 * n + 99) // 100] AS p50,
    delays[(75 * n + 99) // 100] AS p75, delays[(90 * n + 99) // 100] AS p90,
    delays[(99 * n + 99) // 100] AS p99, delays[n] AS max_delay
FROM groups
