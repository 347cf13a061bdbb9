WITH days AS (
    SELECT city, date, temperature_2m_mean, month(date) AS season
    FROM ({{daily_weather}}) WHERE temperature_2m_mean IS NOT NULL)
SELECT city, date, temperature_2m_mean, reference_days, normal, temperature_2m_mean - normal AS anomaly,
       CASE WHEN reference_days >= 10 AND different > 1 THEN anomaly / spread END AS z_score
FROM days
JOIN (SELECT city, season, count(*) AS reference_days, avg(temperature_2m_mean) AS normal,
             stddev_samp(temperature_2m_mean) AS spread, count(DISTINCT temperature_2m_mean) AS different
      FROM days
      GROUP BY ALL) USING (city, season)
