-- uses: flags, causes
WITH sums AS (
    SELECT if(carrier_id IS NULL, 'airport', 'carrier') AS level,
        coalesce(carrier_id, origin_airport_id) AS entity_id, season, cause, cause_no,
        coalesce(sum(cause_minutes), 0)::BIGINT AS minutes
    FROM (
        SELECT *, CASE
            WHEN month(flight_date) IN (12, 1, 2) THEN 'winter'
            WHEN month(flight_date) <= 5 THEN 'spring'
            WHEN month(flight_date) <= 8 THEN 'summer'
            ELSE 'autumn'
        END AS season
        FROM causes
    )
    GROUP BY cause, cause_no, ROLLUP (season), GROUPING SETS ((carrier_id), (origin_airport_id))
),
largest AS (
    SELECT level, entity_id, season, first(cause ORDER BY minutes DESC, cause_no) AS dominant_cause,
        max(minutes) AS dominant_minutes, sum(minutes)::BIGINT AS total_minutes
    FROM sums
    GROUP BY ALL
)
SELECT part.*, part.dominant_minutes / part.total_minutes AS dominant_share,
    part.dominant_cause <> whole.dominant_cause AS differs_from_year
FROM largest AS part JOIN largest AS whole USING (level, entity_id)
WHERE part.season IS NOT NULL AND whole.season IS NULL AND part.total_minutes > 0
