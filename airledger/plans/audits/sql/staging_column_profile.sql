-- uses: raw_text, staged
SELECT column_name, ordinal, (SELECT count(*) FROM staged) - count(text) AS null_rows,
    count(DISTINCT text) AS distinct_values, min(text) AS min_text, max(text) AS max_text,
    max(length(text))::INT AS max_length
FROM (SELECT column_name, (row_number() OVER () - 1)::INT AS ordinal FROM (DESCRIBE raw_flights))
LEFT JOIN (UNPIVOT staged ON COLUMNS(*) INTO NAME column_name VALUE text) USING (column_name)
GROUP BY column_name, ordinal
