-- uses: flags
SELECT carrier_id, month_start, sum(is_flown)::BIGINT AS flown,
    count(*) FILTER (dep_on_time = 1) AS on_time_departures,
    count(*) FILTER (arr_on_time = 1) AS on_time_arrivals,
    avg(dep_on_time) AS on_time_dep_rate, avg(arr_on_time) AS on_time_arr_rate
FROM flags
GROUP BY ALL
