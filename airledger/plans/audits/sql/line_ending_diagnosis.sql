WITH files AS (
    SELECT file_name, count(*) AS line_count, count(*) FILTER (text <> line_text) AS crlf_lines,
        count(*) FILTER (contains(text, chr(13))) AS inner_cr_lines,
        count(*) FILTER (text = '') AS blank_lines,
        count(*) FILTER (text LIKE '%,') AS trailing_comma_lines,
        count(*) FILTER (text LIKE '%rows selected%') AS footer_lines,
        max(length(text))::INT AS longest_line
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS text FROM flight_csv_lines)
    GROUP BY file_name
)
SELECT file_name,
    CASE
        WHEN inner_cr_lines > 0 THEN 'CR' WHEN crlf_lines = 0 THEN 'LF'
        WHEN crlf_lines = line_count THEN 'CRLF' ELSE 'mixed'
    END AS terminator,
    * EXCLUDE (file_name)
FROM files
