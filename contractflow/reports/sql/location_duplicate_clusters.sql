WITH RECURSIVE links AS MATERIALIZED (SELECT here, there FROM ({{location_distances}}) WHERE distance_km <= 1),
reached AS (
    SELECT location_id AS origin, location_id FROM feed_locations
    WHERE location_id NOT IN (SELECT here FROM links WHERE there < here)
    UNION
    SELECT origin, there FROM reached JOIN links ON here = location_id)
SELECT location_id, site_id, count(*) OVER site AS site_size, count(DISTINCT contract_id) OVER site AS site_contracts
FROM (SELECT location_id, min(origin) AS site_id FROM reached GROUP BY ALL) JOIN feed_locations USING (location_id)
WINDOW site AS (PARTITION BY site_id)
