-- uses: raw_text, staged, typed
SELECT *, false AS inserted FROM dim_date
UNION ALL
SELECT day, year(day)::SMALLINT, quarter(day)::SMALLINT, week(day)::SMALLINT, month(day)::SMALLINT,
    day(day)::SMALLINT, dayname(day), monthname(day), isodow(day) > 5, false, true
FROM (
    SELECT unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY))::DATE AS day
    FROM typed
)
WHERE day NOT IN (SELECT flight_date FROM dim_date)
