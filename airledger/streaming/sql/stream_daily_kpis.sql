-- uses: raw_text, staged, typed
SELECT flight_date, carrier_id, count(*) AS flights,
    count(*) FILTER (cancelled) AS cancelled_flights,
    count(*) FILTER (diverted) AS diverted_flights,
    count(*) FILTER (NOT cancelled) AS flown,
    count(*) FILTER (NOT cancelled AND dep_delay BETWEEN -10 AND 10) AS on_time_departures,
    count(*) FILTER (NOT cancelled AND arr_delay BETWEEN -10 AND 10) AS on_time_arrivals
FROM (SELECT DISTINCT * FROM fact_shaped WHERE fit)
GROUP BY ALL
