-- uses: flags
SELECT yr, carrier_id, origin_airport_id, count(*) AS flights, sum(is_flown)::BIGINT AS flown,
    sum(is_cancelled)::BIGINT AS cancelled_flights, sum(is_diverted)::BIGINT AS diverted_flights,
    count(DISTINCT tail_number) AS airframes, avg(dep_on_time) AS on_time_dep_rate,
    avg(arr_on_time) AS on_time_arr_rate,
    coalesce(sum(COLUMNS('^(carrier|weather|nas|security|late_aircraft)_delay$')), 0)::BIGINT
        AS "\0"
FROM flags
GROUP BY CUBE (yr, carrier_id, origin_airport_id)
HAVING count(*) > 0
