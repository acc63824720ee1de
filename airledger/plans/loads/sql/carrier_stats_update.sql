SELECT dim_carrier.* REPLACE (
    coalesce(tails, tail_numbers) AS tail_numbers,
    coalesce(fleet, total_airframes) AS total_airframes
)
FROM dim_carrier LEFT JOIN (
    SELECT carrier_id, string_agg(DISTINCT tail_number, ', ' ORDER BY tail_number) AS tails,
        count(DISTINCT tail_number)::INT AS fleet
    FROM fact_flight
    WHERE tail_number IS NOT NULL
    GROUP BY carrier_id
) USING (carrier_id)
