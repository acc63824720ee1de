-- uses: legs
SELECT tail_number, min(flight_date) AS first_flight_date, max(flight_date) AS last_flight_date,
    count(*) AS total_flights, sum(actual_elapsed_time)::BIGINT AS total_block_minutes,
    sum(distance)::BIGINT AS total_distance, arg_max(dest_airport_id, leg_no) AS last_airport_id,
    arg_max(carrier_id, leg_no) AS last_carrier_id
FROM legs
GROUP BY tail_number
