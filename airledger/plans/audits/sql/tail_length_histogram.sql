-- uses: raw_text, staged
SELECT length(rtrim(tail_number, ' '))::INT AS tail_length, count(*) AS staged_rows,
    count(DISTINCT tail_number) AS distinct_tails,
    count(*) FILTER (tail_number = 'UNKNOW') AS sentinel_rows
FROM staged
GROUP BY ALL
