WITH RECURSIVE sources AS (
    SELECT flight_date, origin_airport_id AS source_airport_id
    FROM fact_flight
    WHERE NOT cancelled AND dep_delay > 0
    GROUP BY flight_date, origin_airport_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY flight_date ORDER BY sum(dep_delay) DESC, origin_airport_id
    )
),
paths AS (
    SELECT flight_date, source_airport_id AS airport_id, source_airport_id, -99999 AS left_at,
        0 AS hops
    FROM sources
    UNION
    SELECT flight_date, dest_airport_id, source_airport_id, sched_dep_time, hops + 1
    FROM paths JOIN fact_flight USING (flight_date)
    WHERE NOT cancelled AND arr_delay >= 15 AND origin_airport_id = airport_id
        AND sched_dep_time > left_at
)
SELECT flight_date, airport_id, source_airport_id, min(hops) AS hops FROM paths GROUP BY ALL
