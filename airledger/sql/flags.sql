flags AS (
    SELECT *,
        year(flight_date)::INT AS yr,
        date_trunc('month', flight_date)::DATE AS month_start,
        (cancelled IS FALSE)::INT AS is_flown,
        (cancelled IS TRUE)::INT AS is_cancelled,
        (diverted IS TRUE)::INT AS is_diverted,
        if(NOT cancelled, coalesce(dep_delay BETWEEN -10 AND 10, false)::INT, NULL) AS dep_on_time,
        if(NOT cancelled, coalesce(arr_delay BETWEEN -10 AND 10, false)::INT, NULL) AS arr_on_time
    FROM fact_flight
)
