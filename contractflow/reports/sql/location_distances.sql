WITH placed AS (SELECT * FROM feed_locations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT a.location_id AS here, b.location_id AS there,
       2 * 6371 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude))
           * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS distance_km
FROM placed a JOIN placed b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
