line_fields AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(
            regexp_replace(line_text, '\r$', '') || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1
        ),
        lambda field: left(if(
            regexp_full_match(field, '(?s)"(?:[^"\\]|\\.)*"'),
            regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'),
            field
        ), 255)
    ) AS f
    FROM flight_csv_lines
)
