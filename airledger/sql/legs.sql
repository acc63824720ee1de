legs AS (
    SELECT *, lag(flight) OVER itinerary AS previous, lead(flight) OVER itinerary AS following,
        row_number() OVER itinerary AS leg_no
    FROM fact_flight AS flight
    WHERE tail_number IS NOT NULL AND NOT cancelled
    WINDOW itinerary AS (
        PARTITION BY tail_number ORDER BY flight_date, sched_dep_time NULLS FIRST, flight_key
    )
)
