-- uses: raw_text, staged, typed, mentions
WITH days AS (
    SELECT airport_id, iata, city_name, state_name, flight_date AS valid_from
    FROM mentions
    WHERE airport_id IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY airport_id, iata, city_name, state_name, flight_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY airport_id, flight_date
        ORDER BY count(*) DESC, iata DESC NULLS LAST, city_name DESC NULLS LAST,
            state_name DESC NULLS LAST
    )
    UNION ALL
    SELECT airport_id, iata, city_name, state_name, NULL FROM dim_airport
),
changes AS (
    SELECT * FROM days
    QUALIFY [iata, city_name, state_name] IS DISTINCT FROM lag([iata, city_name, state_name])
        OVER (PARTITION BY airport_id ORDER BY valid_from NULLS FIRST)
)
SELECT airport_id, (row_number() OVER in_time)::INT AS version_no, iata, city_name, state_name,
    valid_from, lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY airport_id ORDER BY valid_from NULLS FIRST)
