causes AS (
    SELECT flags.*,
        unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
        unnest([1, 2, 3, 4, 5]) AS cause_no,
        unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay])
            AS cause_minutes
    FROM flags
)
