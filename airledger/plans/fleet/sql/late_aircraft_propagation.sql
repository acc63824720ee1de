-- uses: legs
SELECT flight_key, tail_number, inbound.flight_key AS inbound_flight_key,
    inbound.arr_delay AS inbound_arr_delay, dep_delay,
    least(greatest(inbound.arr_delay, 0), greatest(dep_delay, 0))::INT AS inherited_minutes,
    greatest(dep_delay, 0) - inherited_minutes AS originated_minutes, late_aircraft_delay
FROM (
    SELECT *, if(previous.flight_date = flight_date
        AND previous.dest_airport_id = origin_airport_id,
        previous, NULL) AS inbound
    FROM legs
)
