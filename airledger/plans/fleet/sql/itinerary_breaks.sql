-- uses: legs
SELECT carrier_id, date_trunc('month', flight_date)::DATE AS month_start, count(*) AS legs,
    count(*) FILTER (twice) AS double_booked,
    count(*) FILTER (NOT twice AND meets) AS connected,
    count(*) FILTER (NOT twice AND NOT meets AND previous.diverted) AS after_diversion,
    count(*) FILTER (NOT twice AND NOT meets AND previous.diverted IS NOT TRUE) AS unexplained_gaps,
    connected / count(*) AS connected_share
FROM (
    SELECT *, previous.dest_airport_id = origin_airport_id AS meets,
        (previous.flight_date = flight_date AND previous.sched_dep_time = sched_dep_time) IS TRUE
            AS twice
    FROM legs
    WHERE leg_no > 1
)
GROUP BY carrier_id, month_start
