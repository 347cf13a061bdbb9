SELECT city, atr_month, count(*)::INT AS days, (day(last_day(min(date))) - count(*))::INT AS missing_days,
       avg(temperature_2m_mean) AS mean_temperature, min(temperature_2m_min) AS lowest,
       max(temperature_2m_max) AS highest,
       first(date ORDER BY temperature_2m_max DESC, date) FILTER (WHERE temperature_2m_max IS NOT NULL) AS hottest_date,
       sum(precipitation_sum) AS precipitation,
       sum(precipitation_sum) FILTER (WHERE isodow(date) >= 6) AS weekend_precipitation,
       first(weather_code ORDER BY same_code DESC, weather_code) FILTER (WHERE weather_code IS NOT NULL) AS usual_code
FROM (SELECT *, strftime(date, '%Y-%m') AS atr_month,
             count(*) OVER (PARTITION BY city, last_day(date), weather_code) AS same_code
      FROM ({{daily_weather}}))
GROUP BY city, atr_month
