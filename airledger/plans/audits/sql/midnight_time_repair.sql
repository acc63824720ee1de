-- uses: raw_text, staged, typed
SELECT flight_key, flight_date,
    if(source.crs_dep_time = '2400', 0, sched_dep_time)::SMALLINT AS sched_dep_time,
    if(source.crs_arr_time = '2400', 0, sched_arr_time)::SMALLINT AS sched_arr_time,
    if(source.wheels_off = '2400', 0, wheels_off_time)::SMALLINT AS wheels_off_time,
    if(source.wheels_on = '2400', 0, wheels_on_time)::SMALLINT AS wheels_on_time,
    len(list_filter(
        [source.crs_dep_time, source.crs_arr_time, source.wheels_off, source.wheels_on],
        lambda text: text = '2400'
    ))::INT AS repaired_clocks
FROM typed
WHERE flight_date IS NOT NULL AND repaired_clocks > 0
