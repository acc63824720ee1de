-- uses: flags, causes
WITH groups AS (
    SELECT
        CASE grouping(carrier_id, dest_airport_id)
            WHEN 1 THEN 'carrier' WHEN 2 THEN 'route' ELSE 'airport'
        END AS level,
        cause, carrier_id, origin_airport_id, dest_airport_id, count(*) AS flown,
        avg(arr_on_time) AS on_time_arr_rate, coalesce(sum(cause_minutes), 0)::BIGINT AS minutes
    FROM causes
    WHERE NOT cancelled
    GROUP BY cause,
        GROUPING SETS ((carrier_id), (origin_airport_id), (origin_airport_id, dest_airport_id))
)
SELECT level,
    (row_number() OVER (
        PARTITION BY level, cause
        ORDER BY on_time_arr_rate, flown DESC, carrier_id, origin_airport_id, dest_airport_id
    ))::INT AS rank_no,
    * EXCLUDE (level),
    minutes / nullif(
        sum(minutes) OVER (PARTITION BY carrier_id, origin_airport_id, dest_airport_id), 0
    ) AS minutes_share
FROM groups
QUALIFY rank_no <= 10
