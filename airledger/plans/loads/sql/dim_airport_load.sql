-- uses: raw_text, staged, typed, mentions
SELECT *, false AS inserted FROM dim_airport
UNION ALL
SELECT airport_id, NULL, NULL, max(iata), max(city_name), NULL,
    if(regexp_full_match(max(state_fips), ' *[+-]?\d+ *'),
        try_cast(max(state_fips) AS SMALLINT), NULL),
    NULL, max(state_name), true
FROM mentions ANTI JOIN dim_airport USING (airport_id)
WHERE airport_id IS NOT NULL
GROUP BY airport_id
