WITH taxiing AS (
    SELECT flight_key, origin_airport_id, taxi_out,
        (flight_date - DATE '1970-01-01') * 1440 + sched_dep_time + dep_delay AS gate
    FROM fact_flight
    WHERE NOT cancelled AND taxi_out > 0 AND gate IS NOT NULL
), queues AS (
    SELECT me.origin_airport_id, me.taxi_out, count(*) - 1 AS queue_length
    FROM taxiing me JOIN taxiing other USING (origin_airport_id)
    WHERE other.gate <= me.gate AND other.gate + other.taxi_out > me.gate
    GROUP BY me.flight_key, me.origin_airport_id, me.taxi_out
)
SELECT origin_airport_id, queue_length, count(*) AS departures, avg(taxi_out) AS mean_taxi_out,
    mean_taxi_out / first(mean_taxi_out) OVER (PARTITION BY origin_airport_id ORDER BY queue_length)
        AS taxi_out_ratio
FROM queues
GROUP BY origin_airport_id, queue_length
