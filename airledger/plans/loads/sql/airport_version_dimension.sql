-- uses: raw_text, staged, typed, mentions
WITH numbers AS (
    SELECT iata, city_name, state_code, state_name,
        if(regexp_full_match(COLUMNS('seq_id|market_id|wac|state_fips'), ' *[+-]?\d+ *'),
            try_cast(COLUMNS('seq_id|market_id|wac|state_fips') AS INT), NULL)
    FROM mentions
),
descriptions AS (
    SELECT DISTINCT seq_id::BIGINT AS airport_seq_id,
        left(seq_id::VARCHAR, 5)::BIGINT AS airport_id,
        market_id::BIGINT AS city_market_id, left(iata, 5) AS iata,
        left(left(rtrim(city_name, ' '), -4), 50) AS city_name, wac, state_fips,
        left(state_code, 5) AS state_code, left(state_name, 30) AS state_name
    FROM numbers AS n (iata, city_name, state_code, state_name, seq_id, market_id, state_fips, wac)
    WHERE seq_id IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY airport_seq_id) > 1 AS seq_repeated FROM descriptions
