-- uses: raw_text, staged, typed
WITH source AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (fit) FROM fact_shaped WHERE fit)
    QUALIFY count(*) OVER (PARTITION BY flight_key) = 1
)
SELECT *, 'kept' AS action FROM fact_flight ANTI JOIN source USING (flight_key)
UNION ALL
SELECT *, 'unchanged' FROM (FROM source INTERSECT FROM fact_flight)
UNION ALL
SELECT *, if(flight_key IN (SELECT flight_key FROM fact_flight), 'updated', 'inserted')
FROM (FROM source EXCEPT FROM fact_flight)
