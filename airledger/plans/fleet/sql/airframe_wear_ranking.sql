SELECT *,
    (rank() OVER (PARTITION BY carrier_id, yr ORDER BY cycles_per_day DESC))::INT AS wear_rank
FROM (
    SELECT carrier_id, year(flight_date)::INT AS yr, tail_number, count(*) AS cycles,
        count(DISTINCT flight_date) AS active_days, sum(actual_elapsed_time) / 60 AS block_hours,
        cycles / active_days AS cycles_per_day, block_hours / active_days AS hours_per_day
    FROM fact_flight
    WHERE tail_number IS NOT NULL AND NOT cancelled
    GROUP BY carrier_id, yr, tail_number
)
