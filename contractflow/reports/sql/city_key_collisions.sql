WITH keyed AS (SELECT rtrim(lower(city), ' ') AS city_key, city, date FROM weather_facts)
SELECT city_key, count(*) AS spellings, sum(held)::BIGINT AS row_count,
       first(city ORDER BY held DESC, city) AS main_spelling,
       (SELECT count(*)
        FROM (SELECT date FROM keyed k WHERE k.city_key = s.city_key GROUP BY date HAVING count(DISTINCT city) > 1)
       ) AS colliding_dates
FROM (SELECT city_key, city, count(*) AS held FROM keyed GROUP BY ALL) s
GROUP BY city_key
HAVING count(*) > 1
