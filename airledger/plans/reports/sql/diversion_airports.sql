-- uses: raw_text, staged, typed
WITH stops AS (
    SELECT DISTINCT flight_key, tail_number, stop, code, id, ground, wheels_up, left_as
    FROM (SELECT flight_key, source.* FROM typed)
    UNPIVOT INCLUDE NULLS ((code, id, ground, wheels_up, left_as) FOR stop IN (
        (div1_airport, div1_airport_id, div1_total_gtime, div1_wheels_off, div1_tail_num),
        (div2_airport, div2_airport_id, div2_total_gtime, div2_wheels_off, div2_tail_num),
        (div3_airport, div3_airport_id, div3_total_gtime, div3_wheels_off, div3_tail_num),
        (div4_airport, div4_airport_id, div4_total_gtime, div4_wheels_off, div4_tail_num),
        (div5_airport, div5_airport_id, div5_total_gtime, div5_wheels_off, div5_tail_num)
    ))
)
SELECT if(regexp_full_match(id, ' *[+-]?\d+ *'), try_cast(id AS INT), NULL)::BIGINT AS airport_id,
    max(code) AS iata, count(*) AS landings, count(*) FILTER (wheels_up IS NULL) AS ended_here,
    count(*) FILTER (nullif(left_as, 'UNKNOW') <> nullif(tail_number, 'UNKNOW'))
        AS aircraft_changes,
    avg(try_cast(trunc(try_cast(ground AS DECIMAL(9, 2))) AS SMALLINT))
        FILTER (regexp_full_match(ground, ' *[+-]?(\d+\.?\d*|\.\d+) *')) AS mean_ground_minutes
FROM stops
WHERE airport_id IS NOT NULL
GROUP BY airport_id
