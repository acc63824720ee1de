-- uses: flags
SELECT yr, carrier_id, airline_name, count(*) AS flights, sum(is_flown)::BIGINT AS flown,
    avg(arr_on_time) AS on_time_arr_rate, avg(is_cancelled) AS cancellation_rate,
    if(flown > 0, rank() OVER (PARTITION BY yr ORDER BY avg(arr_on_time) NULLS LAST), NULL)::INT
        AS on_time_rank,
    (rank() OVER (PARTITION BY yr ORDER BY avg(is_cancelled) DESC))::INT AS cancellation_rank
FROM flags LEFT JOIN dim_carrier USING (carrier_id)
GROUP BY yr, carrier_id, airline_name
