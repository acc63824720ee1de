-- uses: flags
WITH selected AS (
    SELECT 'all' AS selection, * FROM flags
    UNION ALL SELECT 'quarter', * FROM flags WHERE yr = 2005 AND quarter(flight_date) = 4
    UNION ALL SELECT 'airport', * FROM flags WHERE yr = 2005 AND origin_airport_id = 61234
    UNION ALL SELECT 'carrier', * FROM flags
    WHERE carrier_id = 70117 AND flight_date BETWEEN '2004-05-15' AND '2005-02-14'
)
SELECT selection,
    CASE grouping(carrier_id, origin_airport_id, dest_airport_id)
        WHEN 7 THEN 'total' WHEN 3 THEN 'carrier' WHEN 5 THEN 'airport' ELSE 'route'
    END AS level,
    carrier_id, origin_airport_id, dest_airport_id, count(*) AS flights,
    sum(is_cancelled) / count(*) AS cancellation_rate,
    sum(arr_on_time) / count(arr_on_time) AS on_time_arr_rate,
    if(on_time_arr_rate IS NULL, NULL,
        rank() OVER (PARTITION BY selection, level ORDER BY on_time_arr_rate))::INT AS on_time_rank,
    rank() OVER (PARTITION BY selection, level ORDER BY cancellation_rate DESC)::INT
        AS cancellation_rank,
    coalesce(sum(COLUMNS('^(carrier|weather|nas|security|late_aircraft)_delay')), 0)::BIGINT AS "\0"
FROM selected
GROUP BY selection,
    GROUPING SETS ((), (carrier_id), (origin_airport_id), (origin_airport_id, dest_airport_id))
