WITH flown AS (SELECT * FROM fact_flight WHERE NOT cancelled)
SELECT * FROM dim_airframe ANTI JOIN flown USING (tail_number)
UNION ALL
SELECT tail_number, min(flight_date), max(flight_date), count(*)::INT,
    sum(actual_elapsed_time)::BIGINT, sum(distance)::BIGINT,
    (
        sign(sum(actual_elapsed_time)) * (
            (200 * abs(sum(actual_elapsed_time)) + count(actual_elapsed_time))
            // (2 * count(actual_elapsed_time))
        )::BIGINT * 0.01
    )::DECIMAL(10, 2),
    max_continuous_hops, avg_continuous_hops
FROM dim_airframe JOIN flown USING (tail_number)
GROUP BY tail_number, max_continuous_hops, avg_continuous_hops
