SELECT flight_key, flight_date, yr, qtr, day_name, is_weekend, carrier_id, airline_name,
    origin.iata AS origin_iata, origin.city_name AS origin_city_name,
    origin.state_name AS origin_state_name, dest.iata AS dest_iata,
    dest.city_name AS dest_city_name, dest.state_name AS dest_state_name, tail_number,
    first_flight_date AS airframe_first_flight_date, dep_delay, arr_delay, cancelled, diverted
FROM fact_flight
LEFT JOIN dim_date USING (flight_date)
LEFT JOIN dim_carrier USING (carrier_id)
LEFT JOIN dim_airframe USING (tail_number)
LEFT JOIN dim_airport AS origin ON origin.airport_id = origin_airport_id
LEFT JOIN dim_airport AS dest ON dest.airport_id = dest_airport_id
