SELECT batch_id, count(*) AS row_count, count(*) - count(city) AS null_city, count(*) - count(date) AS bad_date,
       CASE WHEN count(source) = 0 THEN 0 ELSE count(*) - count(source) END AS null_source,
       count(*) FILTER (WHERE length(city) > 255 OR length(source) > 255) AS too_long,
       count(date || city) - count(DISTINCT date || city) AS duplicate_keys,
       null_city + bad_date + null_source + too_long + duplicate_keys = 0 AS accepted
FROM (SELECT DISTINCT * FROM ({{typed_deliveries}}))
GROUP BY batch_id
