-- uses: legs
SELECT tail_number, arg_min(flight_key, leg_no) AS first_flight_key, carrier_id,
    min(flight_date) AS first_flight_date, max(flight_date) AS last_flight_date,
    count(*) AS cycles, sum(actual_elapsed_time)::BIGINT AS block_minutes
FROM (
    SELECT *,
        leg_no - row_number() OVER (PARTITION BY tail_number, carrier_id ORDER BY leg_no) AS stint
    FROM legs
)
GROUP BY tail_number, carrier_id, stint
