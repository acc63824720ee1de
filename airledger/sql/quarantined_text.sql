objects AS (
    SELECT quarantine_id,
        if(json_valid(row_data) AND regexp_matches(row_data, '^\s*\{'), row_data, NULL) AS j
    FROM bad_rows
),
texts AS (
    SELECT quarantine_id::VARCHAR AS quarantine_id, (j IS NOT NULL)::VARCHAR AS readable,
        unnest(from_json(j, '{
            "yr": "TEXT", "mnth": "TEXT", "day_of_month": "TEXT", "flight_date": "TEXT",
            "dot_id_reporting_airline": "TEXT", "tail_number": "TEXT",
            "flight_number_reporting_airline": "TEXT", "origin_airport_id": "TEXT",
            "dest_airport_id": "TEXT", "crs_dep_time": "TEXT", "crs_arr_time": "TEXT",
            "wheels_off": "TEXT", "wheels_on": "TEXT", "dep_delay": "TEXT", "arr_delay": "TEXT",
            "taxi_out": "TEXT", "taxi_in": "TEXT", "air_time": "TEXT", "crs_elapsed_time": "TEXT",
            "actual_elapsed_time": "TEXT", "distance": "TEXT", "carrier_delay": "TEXT",
            "weather_delay": "TEXT", "nas_delay": "TEXT", "security_delay": "TEXT",
            "late_aircraft_delay": "TEXT", "cancelled": "TEXT", "diverted": "TEXT",
            "div_arr_delay": "TEXT", "div_airport_landings": "TEXT", "div_reached_dest": "TEXT",
            "div_actual_elapsed_time": "TEXT", "div_distance": "TEXT", "total_add_gtime": "TEXT",
            "longest_add_gtime": "TEXT"
        }'))
    FROM objects
),
date_parts AS (
    SELECT quarantine_id,
        if(regexp_full_match(COLUMNS('^(yr|mnth|day_of_month)$'), ' *[+-]?\d+ *'),
            try_cast(COLUMNS('^(yr|mnth|day_of_month)$') AS INT), NULL) AS "\0_no",
        coalesce(
            if(regexp_full_match(flight_date, ' *\d{4}-\d\d-\d\d *'),
                try_strptime(trim(flight_date), '%Y-%m-%d'), NULL),
            if(regexp_full_match(flight_date, ' *\d{8} *'),
                try_strptime(trim(flight_date), '%Y%m%d'), NULL),
            if(regexp_full_match(flight_date, ' *\d\d?/\d\d?/\d{4} *'),
                try_strptime(trim(flight_date), '%m/%d/%Y'), NULL)
        ) AS written_date
    FROM texts
),
staged AS (
    SELECT nullif(COLUMNS(*), '') AS "\0"
    FROM (
        SELECT texts.* REPLACE (
            if(year(written_date) > 0, flight_date,
                printf('%04d-%02d-%02d', yr_no, mnth_no, day_of_month_no)) AS flight_date,
            if(wheels_off = '2400', '0000', wheels_off) AS wheels_off,
            if(wheels_on = '2400', '0000', wheels_on) AS wheels_on
        )
        FROM texts JOIN date_parts USING (quarantine_id)
    )
)
