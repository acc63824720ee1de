-- uses: raw_text, staged
SELECT
    (row_number() OVER (ORDER BY count(dest_airport_id) DESC, dest_airport_seq_id NULLS FIRST))::INT
        AS rank_no,
    dest_airport_seq_id, count(dest_airport_id) AS airport_ids, sum(copies)::BIGINT AS staged_rows,
    coalesce(list(dest_airport_id ORDER BY dest_airport_id)
        FILTER (copies > 1 AND dest_airport_id IS NOT NULL), []) AS repeated_ids
FROM (SELECT dest_airport_seq_id, dest_airport_id, count(*) AS copies FROM staged GROUP BY ALL)
GROUP BY dest_airport_seq_id
QUALIFY rank_no <= 5
