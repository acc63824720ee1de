-- uses: raw_text, staged, typed
WITH objects AS (
    SELECT flight_key, flight_date, (
        SELECT json_merge_patch('{}', to_json(texts))
        FROM (
            SELECT source.flight_date, source.dot_id_reporting_airline, source.origin_airport_id,
                source.dest_airport_id, source.tail_number, source.flight_number_reporting_airline,
                source.crs_dep_time, source.crs_arr_time, source.wheels_off, source.wheels_on,
                source.dep_delay, source.arr_delay, source.taxi_out, source.taxi_in,
                source.air_time, source.crs_elapsed_time, source.actual_elapsed_time,
                source.distance, source.carrier_delay, source.weather_delay, source.nas_delay,
                source.security_delay, source.late_aircraft_delay, source.cancelled,
                source.diverted, source.div_arr_delay, source.div_airport_landings,
                source.div_reached_dest, source.div_actual_elapsed_time, source.div_distance,
                source.total_add_gtime, source.longest_add_gtime
        ) AS texts
    ) AS object
    FROM typed
    WHERE source.div_airport_landings IS NOT NULL
)
SELECT flight_key, flight_date, len(json_keys(object))::INT AS field_count,
    object::VARCHAR AS flight_json
FROM objects
