WITH days AS ({{daily_weather}})
SELECT d.city, d.date, avg(d.temperature_2m_mean) OVER week AS temperature_7d,
       (count(d.temperature_2m_mean) OVER week)::INT AS values_7d,
       sum(d.precipitation_sum) OVER thirty AS precipitation_30d,
       max(d.wind_gusts_10m_max) OVER thirty AS gust_30d, d.temperature_2m_mean - y.temperature_2m_mean AS year_change
FROM days d
LEFT JOIN days y
  ON y.city = d.city AND year(y.date) = year(d.date) - 1 AND month(y.date) = month(d.date) AND day(y.date) = day(d.date)
WINDOW week AS (PARTITION BY d.city ORDER BY d.date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW),
       thirty AS (PARTITION BY d.city ORDER BY d.date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
