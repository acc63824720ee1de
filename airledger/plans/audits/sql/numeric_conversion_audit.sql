-- uses: raw_text, staged
WITH measures AS (
    SELECT column_name FROM (DESCRIBE fact_flight)
    WHERE column_type = 'SMALLINT' AND NOT regexp_matches(column_name, '^(sched|wheels)_')
),
cells AS (
    SELECT *, regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+) *') AS is_decimal,
        trunc(if(is_decimal, try_cast(trim(text) AS DECIMAL(38, 2)), NULL)) AS whole,
        if(column_name = 'div_airport_landings', try_cast(whole AS UTINYINT),
            try_cast(whole AS SMALLINT)) AS value
    FROM measures LEFT JOIN (UNPIVOT staged ON COLUMNS(*) INTO NAME column_name VALUE text)
        USING (column_name)
)
SELECT column_name, count(text) AS filled,
    count(text) FILTER (
        NOT regexp_full_match(text, ' *[+-]?\d+ *') OR try_cast(text AS INT) IS NULL
    ) AS strict_failures,
    count(*) FILTER (NOT is_decimal) AS not_numeric,
    count(*) FILTER (is_decimal AND regexp_matches(text, '\.\d')
        AND NOT regexp_matches(text, '\.(0 *$|00 *$|00[0-4]|99[5-9])')) AS fractional,
    count(*) FILTER (is_decimal AND value IS NULL) AS out_of_range,
    min(value) AS min_value, max(value) AS max_value
FROM cells
GROUP BY column_name
