SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS rows_kept, sum(copies - 1)::BIGINT AS rows_removed,
       count(DISTINCT city) AS cities, min(id) AS min_id, max(id) AS max_id, max(load_dts) AS last_load_dts
FROM ({{current_weather}}) JOIN (SELECT city, date, count(*) AS copies
      FROM weather_facts GROUP BY ALL) USING (city, date)
GROUP BY month_start
