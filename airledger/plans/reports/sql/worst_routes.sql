-- uses: flags
SELECT origin_airport_id, dest_airport_id, origin.iata AS origin_iata, dest.iata AS dest_iata,
    count(*) AS flights, sum(is_flown)::BIGINT AS flown, avg(arr_on_time) AS on_time_arr_rate,
    avg(is_cancelled) AS cancellation_rate,
    if(flown > 0, rank() OVER (ORDER BY avg(arr_on_time) NULLS LAST), NULL)::INT AS on_time_rank,
    (rank() OVER (ORDER BY avg(is_cancelled) DESC))::INT AS cancellation_rank
FROM flags
LEFT JOIN dim_airport AS origin ON origin.airport_id = origin_airport_id
LEFT JOIN dim_airport AS dest ON dest.airport_id = dest_airport_id
GROUP BY origin_airport_id, dest_airport_id, origin.iata, dest.iata
