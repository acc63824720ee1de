-- uses: raw_text, staged, typed
WITH pairs AS (
    SELECT *, count(*) OVER (PARTITION BY iata) AS holders
    FROM (
        SELECT iata, carrier_id FROM dim_carrier
        UNION
        SELECT source.iata_code_reporting_airline, carrier_id FROM typed
    )
    WHERE iata <> '' AND carrier_id IS NOT NULL
),
periods AS (
    SELECT carrier_id, min(flight_date) AS first_flight_date, max(flight_date) AS last_flight_date
    FROM (
        SELECT carrier_id, flight_date FROM fact_flight
        UNION ALL
        SELECT carrier_id, flight_date FROM typed
    )
    GROUP BY carrier_id
)
SELECT pairs.*, airline_name, active_through, first_flight_date, last_flight_date
FROM pairs LEFT JOIN dim_carrier USING (carrier_id) LEFT JOIN periods USING (carrier_id)
WHERE holders > 1
