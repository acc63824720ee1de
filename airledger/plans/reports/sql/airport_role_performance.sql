-- uses: flags
WITH leaving AS (
    SELECT origin_airport_id AS airport_id, count(*) AS flights,
        count(*) FILTER (cancelled) AS cancellations, avg(dep_on_time) AS on_time_dep_rate
    FROM flags
    GROUP BY ALL
),
arriving AS (
    SELECT dest_airport_id AS airport_id, count(*) AS flights,
        count(*) FILTER (cancelled) AS cancellations, count(*) FILTER (diverted) AS diversions,
        avg(arr_on_time) AS on_time_arr_rate
    FROM flags
    GROUP BY ALL
)
SELECT airport_id, iata, coalesce(leaving.flights, 0) AS departures,
    coalesce(arriving.flights, 0) AS arrivals,
    coalesce(leaving.cancellations, 0) AS cancelled_departures,
    coalesce(arriving.cancellations, 0) AS cancelled_arrivals,
    coalesce(diversions, 0) AS diverted_arrivals, on_time_dep_rate, on_time_arr_rate
FROM leaving FULL JOIN arriving USING (airport_id) LEFT JOIN dim_airport USING (airport_id)
