-- uses: legs
SELECT flight_key, tail_number, flight_date, dest_airport_id AS turnaround_airport_id,
    sched_arr_time, following.flight_date AS next_flight_date,
    following.sched_dep_time AS next_dep_time,
    1440 * (next_flight_date - flight_date) + next_dep_time - sched_arr_time AS turnaround_minutes
FROM legs
WHERE following.origin_airport_id = dest_airport_id
