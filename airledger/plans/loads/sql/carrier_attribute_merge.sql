SELECT *, 'kept' AS action FROM dim_carrier ANTI JOIN carrier_reference USING (carrier_id)
UNION ALL
SELECT listed.*, old.tail_numbers, old.total_airframes,
    CASE
        WHEN old.carrier_id IS NULL THEN 'inserted'
        WHEN old.iata = listed.iata AND old.airline_name = listed.airline_name
            AND old.merged_into IS NOT DISTINCT FROM listed.merged_into
            AND old.active_through IS NOT DISTINCT FROM listed.active_through THEN 'unchanged'
        ELSE 'updated'
    END
FROM carrier_reference AS listed LEFT JOIN dim_carrier AS old ON old.carrier_id = listed.carrier_id
