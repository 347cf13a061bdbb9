WITH observed AS (
    SELECT city, date, temperature_2m_mean AS degrees FROM ({{daily_weather}}) WHERE temperature_2m_mean IS NOT NULL),
days AS (
    SELECT city, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM weather_facts GROUP BY city)
SELECT d.city, d.date,
       CASE WHEN a.date = b.date THEN a.degrees
            ELSE (a.degrees * (b.date - d.date) + b.degrees * (d.date - a.date)) / (b.date - a.date) END AS temperature,
       CASE WHEN a.date = b.date THEN 'observed' WHEN a.date < b.date THEN 'interpolated' ELSE 'unfilled' END AS origin,
       CASE WHEN a.date < b.date THEN (b.date - a.date - 1)::INT END AS gap_days
FROM days d
ASOF LEFT JOIN observed a ON a.city = d.city AND a.date <= d.date
ASOF LEFT JOIN observed b ON b.city = d.city AND b.date >= d.date
