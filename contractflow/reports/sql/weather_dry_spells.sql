SELECT city, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days, max(temperature_2m_max) AS highest
FROM (SELECT *, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INT AS streak
      FROM ({{daily_weather}})
      WHERE precipitation_sum >= 0 AND precipitation_sum < 1)
GROUP BY city, streak
HAVING count(*) >= 5
