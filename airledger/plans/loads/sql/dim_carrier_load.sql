-- uses: raw_text, staged, typed
SELECT *, 'existing' AS member_source FROM dim_carrier
UNION ALL
SELECT *, NULL, NULL, 'reference' FROM carrier_reference ANTI JOIN dim_carrier USING (carrier_id)
UNION ALL
SELECT carrier_id, coalesce(max(source.iata_code_reporting_airline), '??'),
    'Unknown carrier ' || carrier_id, NULL, NULL, NULL, NULL, 'inferred'
FROM typed ANTI JOIN dim_carrier USING (carrier_id) ANTI JOIN carrier_reference USING (carrier_id)
WHERE carrier_id IS NOT NULL
GROUP BY carrier_id
