-- uses: flags
WITH everyone AS (
    SELECT yr, origin_airport_id, count(*) AS all_carriers_flights,
        count(*) FILTER (cancelled) AS all_carriers_cancelled
    FROM flags
    GROUP BY ALL
)
SELECT yr, origin_airport_id, carrier_id, count(*) AS flights,
    count(*) FILTER (cancelled) AS cancelled_flights, all_carriers_flights, all_carriers_cancelled,
    cancelled_flights / nullif(all_carriers_cancelled, 0) AS cancellation_share,
    cancelled_flights / flights AS cancellation_rate,
    all_carriers_cancelled / all_carriers_flights AS all_carriers_rate
FROM flags JOIN everyone USING (yr, origin_airport_id)
GROUP BY yr, origin_airport_id, carrier_id, all_carriers_flights, all_carriers_cancelled
