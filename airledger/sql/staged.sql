staged AS (
    SELECT nullif(COLUMNS(*), '') AS "\0"
    FROM delivered
    WHERE yr <> '' AND lower(rtrim(yr, ' ')) <> 'year'
)
