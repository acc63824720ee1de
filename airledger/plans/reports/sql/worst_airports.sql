-- uses: flags
SELECT origin_airport_id, iata, city_name, count(*) AS flights, sum(is_flown)::BIGINT AS flown,
    avg(dep_on_time) AS on_time_dep_rate, avg(is_cancelled) AS cancellation_rate,
    if(flown > 0, rank() OVER (ORDER BY avg(dep_on_time) NULLS LAST), NULL)::INT AS on_time_rank,
    (rank() OVER (ORDER BY avg(is_cancelled) DESC))::INT AS cancellation_rank
FROM flags LEFT JOIN dim_airport ON airport_id = origin_airport_id
GROUP BY origin_airport_id, iata, city_name
