-- uses: flags, causes
WITH flights AS (
    SELECT flight_key, month_start, carrier_id, arr_delay - coalesce(sum(cause_minutes), 0) AS rest,
        count(*) FILTER (cause_minutes <> 0) > 0 AS blamed,
        CASE
            WHEN arr_delay IS NULL OR arr_delay < 15 THEN NULL
            WHEN count(cause_minutes) = 0 THEN 'unreported'
            WHEN NOT blamed THEN 'zero_filled'
            WHEN rest = 0 THEN 'balanced'
            ELSE 'unbalanced'
        END AS class
    FROM causes
    GROUP BY flight_key, month_start, carrier_id, arr_delay
)
SELECT month_start, carrier_id, count(class) AS late_flights,
    count(*) FILTER (class = 'unreported') AS unreported,
    count(*) FILTER (class = 'zero_filled') AS zero_filled,
    count(*) FILTER (class = 'balanced') AS balanced,
    count(*) FILTER (class = 'unbalanced') AS unbalanced,
    coalesce(sum(rest) FILTER (class IS NOT NULL), 0)::BIGINT AS unexplained_minutes,
    count(*) FILTER (class IS NULL AND blamed) AS stray_flights
FROM flights
GROUP BY ALL
