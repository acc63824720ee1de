-- uses: raw_text, staged, typed, mentions
SELECT airport_id, count(*) AS variants, count(DISTINCT seq_no) AS seq_ids,
    count(DISTINCT iata) AS codes, count(DISTINCT city_name) AS city_names
FROM (
    SELECT DISTINCT airport_id, iata, city_name,
        if(regexp_full_match(seq_id, ' *[+-]?\d+ *'), try_cast(seq_id AS INT), NULL) AS seq_no
    FROM mentions
    WHERE airport_id IS NOT NULL
)
GROUP BY airport_id
HAVING count(*) > 1
