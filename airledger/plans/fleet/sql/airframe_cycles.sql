SELECT tail_number, min(flight_date) AS first_flight_date, max(flight_date) AS last_flight_date,
    count(*) AS cycles, sum(actual_elapsed_time)::BIGINT AS block_minutes,
    sum(distance)::BIGINT AS distance_flown, block_minutes // cycles AS whole_minutes_per_cycle,
    (sign(block_minutes) * ((200 * abs(block_minutes) + cycles) // (2 * cycles)) * 0.01)
        ::DECIMAL(10, 2) AS avg_minutes_per_cycle,
    min(carrier_id) AS min_carrier_id
FROM fact_flight
GROUP BY tail_number
