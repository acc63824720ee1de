delivered AS (SELECT * FROM raw_flights)
