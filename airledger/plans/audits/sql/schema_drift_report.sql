-- uses: line_fields
WITH layout AS (
    SELECT list(column_name) AS columns, list(
        CASE column_name
            WHEN 'yr' THEN 'year' WHEN 'qtr' THEN 'quarter' WHEN 'mnth' THEN 'month'
            ELSE replace(column_name, '_', '')
        END
    ) AS expected
    FROM (DESCRIBE raw_flights)
),
files AS (
    SELECT file_name, arg_min(f, line_no) AS first_line,
        lower(rtrim(first_line[1], ' ')) = 'year' AS has_header,
        count(*) FILTER (f[1] <> '' AND lower(rtrim(f[1], ' ')) <> 'year') AS staged_rows,
        count(*) FILTER (
            f[1] <> '' AND lower(rtrim(f[1], ' ')) <> 'year' AND len(f) NOT IN (109, 110)
        ) AS odd_width_rows
    FROM line_fields
    GROUP BY file_name
),
compared AS (
    SELECT file_name, has_header,
        if(has_header, list_filter(columns, lambda name, i: expected[i] NOT IN names), NULL)
            AS missing_columns,
        if(has_header, len(list_filter(
            first_line, lambda field, i: field <> '' AND names[i] NOT IN expected
        )), NULL)::INT AS extra_columns,
        if(has_header, len(list_filter(
            expected, lambda name, i: name IN names AND name IS DISTINCT FROM names[i]
        )), NULL)::INT AS moved_columns,
        staged_rows, odd_width_rows
    FROM (
        SELECT *, list_transform(first_line, lambda field: lower(replace(field, '_', ''))) AS names
        FROM files
    ), layout
)
SELECT *, coalesce(len(missing_columns) + extra_columns + moved_columns, 0) + odd_width_rows > 0
    AS drifted
FROM compared
