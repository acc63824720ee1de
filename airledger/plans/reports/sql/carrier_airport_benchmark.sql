-- uses: flags
SELECT DISTINCT carrier_id, origin_airport_id,
    count(*) OVER (PARTITION BY carrier_id, origin_airport_id) AS flown,
    avg(dep_on_time) OVER (PARTITION BY carrier_id, origin_airport_id) AS focus_rate,
    avg(dep_on_time) OVER (PARTITION BY origin_airport_id) AS airport_rate,
    avg(dep_on_time) OVER (PARTITION BY carrier_id) AS carrier_rate,
    avg(dep_on_time) OVER () AS network_rate
FROM flags
WHERE NOT cancelled
