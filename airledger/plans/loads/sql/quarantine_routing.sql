-- uses: raw_text, staged, typed
SELECT * FROM (
    SELECT unnest([
            if(flight_date IS NULL, 'unparseable FlightDate', NULL),
            if(carrier_id + origin_airport_id + dest_airport_id IS NULL, 'missing key', NULL),
            if(source.tail_number = 'UNKNOW', 'unknown tail', NULL),
            if(length(tail_number) > 10, 'tail too long', NULL),
            if(source.wheels_off IS NOT NULL AND wheels_off_time IS NULL,
                'unparseable WheelsOff', NULL),
            if(source.wheels_on IS NOT NULL AND wheels_on_time IS NULL, 'unparseable WheelsOn',
                NULL)
        ]) AS failed_rule,
        flight_key, source.flight_date AS flight_date_text, source.tail_number AS tail_text,
        json_merge_patch('{}', to_json(source))::VARCHAR AS row_data
    FROM typed
)
WHERE failed_rule IS NOT NULL
