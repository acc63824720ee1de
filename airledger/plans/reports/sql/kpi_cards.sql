-- uses: flags
WITH cards AS (
    SELECT yr, carrier_id,
        unnest(['flights', 'cancelled_flights', 'diverted_flights', 'cancellation_rate',
            'diversion_rate', 'on_time_dep_rate', 'on_time_arr_rate']) AS kpi,
        unnest([count(*), sum(is_cancelled), sum(is_diverted), avg(is_cancelled),
            avg(is_diverted), avg(dep_on_time), avg(arr_on_time)]) AS cy
    FROM flags
    GROUP BY yr, ROLLUP (carrier_id)
)
SELECT now.*, before.cy AS py, (now.cy - before.cy) / nullif(before.cy, 0) AS yoy
FROM cards AS now LEFT JOIN cards AS before ON before.yr = now.yr - 1 AND before.kpi = now.kpi
    AND before.carrier_id IS NOT DISTINCT FROM now.carrier_id
