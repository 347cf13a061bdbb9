WITH days AS (
    SELECT city, date, temperature_2m_mean AS temperature, location_id
    FROM ({{daily_weather}})
    LEFT JOIN (SELECT city, min(location_id) AS location_id
               FROM feed_locations
               WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
               GROUP BY city) USING (city)),
donors AS (
    SELECT here, city, date, distance_km, temperature
    FROM ({{location_distances}}) JOIN days ON location_id = there
    WHERE distance_km <= 50 AND temperature IS NOT NULL)
SELECT g.city, g.date, d.city AS donor_city, distance_km, d.temperature
FROM days g LEFT JOIN donors d ON here = g.location_id AND d.date = g.date
WHERE g.temperature IS NULL
QUALIFY row_number() OVER (PARTITION BY g.city, g.date ORDER BY distance_km, d.city) = 1
