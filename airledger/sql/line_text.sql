delivered AS (
    SELECT
        file_name, line_no::VARCHAR AS line_no,
        f[1] AS yr, f[6] AS flight_date, f[8] AS dot_id_reporting_airline, f[10] AS tail_number,
        f[11] AS flight_number_reporting_airline, f[12] AS origin_airport_id,
        f[21] AS dest_airport_id, f[30] AS crs_dep_time, f[32] AS dep_delay, f[37] AS taxi_out,
        f[38] AS wheels_off, f[39] AS wheels_on, f[40] AS taxi_in, f[41] AS crs_arr_time,
        f[43] AS arr_delay, f[48] AS cancelled, f[50] AS diverted, f[51] AS crs_elapsed_time,
        f[52] AS actual_elapsed_time, f[53] AS air_time, f[55] AS distance,
        f[57] AS carrier_delay, f[58] AS weather_delay, f[59] AS nas_delay,
        f[60] AS security_delay, f[61] AS late_aircraft_delay, f[63] AS total_add_gtime,
        f[64] AS longest_add_gtime, f[65] AS div_airport_landings, f[66] AS div_reached_dest,
        f[67] AS div_actual_elapsed_time, f[68] AS div_arr_delay, f[69] AS div_distance
    FROM line_fields
)
