-- uses: flags
WITH months AS (
    SELECT month_start, count(flight_key) AS scheduled, count(*) FILTER (NOT cancelled) AS flown,
        count(*) FILTER (cancelled) AS cancelled_flights, avg(is_cancelled) AS cancellation_rate
    FROM (
        SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
        FROM flags
    ) LEFT JOIN flags USING (month_start)
    GROUP BY ALL
)
SELECT *, flown / nullif(lag(flown) OVER in_time, 0) - 1 AS change_from_prior_month,
    flown / nullif(lag(flown, 12) OVER in_time, 0) - 1 AS change_from_prior_year,
    min(flown) OVER (in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_low,
    coalesce(flown < prior_low, false) AS record_low
FROM months
WINDOW in_time AS (ORDER BY month_start)
