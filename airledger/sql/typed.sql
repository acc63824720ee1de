parsed AS (
    SELECT
        staged AS source,
        CASE
            WHEN regexp_full_match(flight_date, ' *\d{4}-\d\d-\d\d *')
                THEN try_strptime(trim(flight_date), '%Y-%m-%d')
            WHEN regexp_full_match(flight_date, ' *\d{8} *')
                THEN try_strptime(trim(flight_date), '%Y%m%d')
            WHEN regexp_full_match(flight_date, ' *\d\d?/\d\d?/\d{4} *')
                THEN try_strptime(trim(flight_date), '%m/%d/%Y')
        END::DATE AS any_date,
        if(year(any_date) > 0, any_date, NULL) AS day,
        if(regexp_full_match(COLUMNS(*), ' *[+-]?\d+ *'),
            try_cast(COLUMNS(*) AS INT), NULL) AS "\0_integer",
        if(regexp_full_match(COLUMNS(*), ' *[+-]?(\d+\.?\d*|\.\d+) *'),
            try_cast(trim(COLUMNS(*)) AS DECIMAL(18, 2)), NULL) AS "\0_decimal",
        if(regexp_full_match(COLUMNS(*), '([01]\d|2[0-3])[0-5]\d'),
            (COLUMNS(*)[1:2]::INT * 60 + COLUMNS(*)[3:4]::INT)::SMALLINT, NULL) AS "\0_clock"
    FROM staged
),
typed AS (
    SELECT
        ('0x' || right(sha256(concat_ws('|',
            strftime(day, '%Y%m%d'), dot_id_reporting_airline_integer,
            flight_number_reporting_airline_integer, origin_airport_id_integer, crs_dep_time_integer
        )), 16))::UBIGINT::BIT::BIGINT AS flight_key,
        day AS flight_date,
        dot_id_reporting_airline_integer::BIGINT AS carrier_id,
        origin_airport_id_integer::BIGINT AS origin_airport_id,
        dest_airport_id_integer::BIGINT AS dest_airport_id,
        nullif(source.tail_number, 'UNKNOW') AS tail_number,
        flight_number_reporting_airline_integer AS flight_number,
        crs_dep_time_clock AS sched_dep_time,
        crs_arr_time_clock AS sched_arr_time,
        wheels_off_clock AS wheels_off_time,
        wheels_on_clock AS wheels_on_time,
        try_cast(trunc(dep_delay_decimal) AS SMALLINT) AS dep_delay,
        try_cast(trunc(arr_delay_decimal) AS SMALLINT) AS arr_delay,
        try_cast(trunc(taxi_out_decimal) AS SMALLINT) AS taxi_out,
        try_cast(trunc(taxi_in_decimal) AS SMALLINT) AS taxi_in,
        try_cast(trunc(air_time_decimal) AS SMALLINT) AS air_time,
        try_cast(trunc(crs_elapsed_time_decimal) AS SMALLINT) AS crs_elapsed_time,
        try_cast(trunc(actual_elapsed_time_decimal) AS SMALLINT) AS actual_elapsed_time,
        try_cast(trunc(distance_decimal) AS SMALLINT) AS distance,
        try_cast(trunc(carrier_delay_decimal) AS SMALLINT) AS carrier_delay,
        try_cast(trunc(weather_delay_decimal) AS SMALLINT) AS weather_delay,
        try_cast(trunc(nas_delay_decimal) AS SMALLINT) AS nas_delay,
        try_cast(trunc(security_delay_decimal) AS SMALLINT) AS security_delay,
        try_cast(trunc(late_aircraft_delay_decimal) AS SMALLINT) AS late_aircraft_delay,
        if(abs(cancelled_decimal) < 10, cancelled_decimal <> 0, NULL) AS cancelled,
        if(abs(diverted_decimal) < 10, diverted_decimal <> 0, NULL) AS diverted,
        try_cast(trunc(div_arr_delay_decimal) AS SMALLINT) AS div_arr_delay,
        try_cast(trunc(div_airport_landings_decimal) AS UTINYINT)::SMALLINT AS div_airport_landings,
        if(abs(div_reached_dest_decimal) < 10, div_reached_dest_decimal <> 0, NULL)
            AS div_reached_dest,
        try_cast(trunc(div_actual_elapsed_time_decimal) AS SMALLINT) AS div_actual_elapsed_time,
        try_cast(trunc(div_distance_decimal) AS SMALLINT) AS div_distance,
        try_cast(trunc(total_add_gtime_decimal) AS SMALLINT) AS total_add_gtime,
        try_cast(trunc(longest_add_gtime_decimal) AS SMALLINT) AS longest_add_gtime,
        source,
        crs_dep_time_integer AS scheduled_hhmm,
        day IS NOT NULL AND carrier_id IS NOT NULL AND origin_airport_id IS NOT NULL
            AND dest_airport_id IS NOT NULL AND coalesce(length(tail_number), 0) <= 10 AS fit
    FROM parsed
),
fact_shaped AS (SELECT * EXCLUDE (source, scheduled_hhmm) FROM typed)
