-- uses: flags
WITH counts AS (
    SELECT origin_airport_id, month_start, count(*) AS flights FROM flags WHERE NOT cancelled
    GROUP BY ALL
),
network AS (SELECT month_start, sum(flights) AS flights FROM counts GROUP BY ALL),
shock AS (
    SELECT (before.month_start + INTERVAL 1 YEAR)::DATE AS shock_month
    FROM network AS before
    LEFT JOIN network AS now ON now.month_start = before.month_start + INTERVAL 1 YEAR
    WHERE shock_month <= (SELECT max(month_start) FROM network)
    ORDER BY coalesce(now.flights, 0) / before.flights, shock_month
    LIMIT 1
),
baselines AS (
    SELECT origin_airport_id, shock_month, sum(flights) / 12 AS baseline
    FROM counts JOIN shock
        ON month_start < shock_month AND month_start >= shock_month - INTERVAL 1 YEAR
    GROUP BY ALL
)
SELECT origin_airport_id, shock_month, baseline,
    coalesce(max(flights) FILTER (month_start = shock_month), 0) AS shock_flights,
    min(month_start) FILTER (month_start > shock_month AND flights >= baseline) AS recovery_month,
    date_diff('month', shock_month, recovery_month)::INT AS months_to_recover
FROM baselines JOIN counts USING (origin_airport_id)
GROUP BY origin_airport_id, shock_month, baseline
