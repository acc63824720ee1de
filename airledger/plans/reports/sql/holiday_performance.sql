-- uses: flags
SELECT carrier_id, is_holiday, count(*) AS flights, count(DISTINCT flight_date) AS day_count,
    flights / day_count AS flights_per_day, avg(is_cancelled) AS cancellation_rate,
    avg(arr_on_time) AS on_time_arr_rate, avg(arr_delay) FILTER (NOT cancelled) AS mean_arr_delay
FROM (SELECT *, flight_date IN (SELECT holiday_date FROM holiday_calendar) AS is_holiday FROM flags)
GROUP BY carrier_id, is_holiday
