SELECT ['city', 'batch', NULL, 'total'][grouping(batch_id, city) + 1] AS grain, batch_id, city, count(*) AS row_count,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM weather_raw
GROUP BY ROLLUP (batch_id, city)
