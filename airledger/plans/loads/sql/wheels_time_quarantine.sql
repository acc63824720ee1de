-- uses: raw_text, staged, typed
SELECT 'raw_flights' AS source_table,
    'unparseable ' || concat_ws(' and ',
        if(source.wheels_off IS NOT NULL AND wheels_off_time IS NULL, 'WheelsOff', NULL),
        if(source.wheels_on IS NOT NULL AND wheels_on_time IS NULL, 'WheelsOn', NULL)
    ) AS failed_rule,
    flight_key, source.wheels_off, source.wheels_on,
    json_merge_patch('{}', to_json(source))::VARCHAR AS row_data
FROM typed
WHERE failed_rule <> 'unparseable '
