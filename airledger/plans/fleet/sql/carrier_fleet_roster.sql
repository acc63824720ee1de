WITH joinings AS (
    SELECT carrier_id, tail_number, min(flight_date) AS joined FROM fact_flight GROUP BY ALL
)
SELECT carrier_id, count(tail_number) AS airframes, count(*) FILTER (used) AS taken_over,
    string_agg(tail_number, ', ' ORDER BY joined, tail_number) AS roster
FROM (
    SELECT *, EXISTS (
        FROM joinings AS other
        WHERE other.tail_number = own.tail_number AND other.carrier_id <> own.carrier_id
            AND other.joined < own.joined
    ) AS used
    FROM joinings AS own
)
GROUP BY carrier_id
