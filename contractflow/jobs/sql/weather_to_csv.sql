SELECT date, nullif(city, '') AS city, TIMESTAMP '2026-01-15 12:00:00' AS dts, {{weather_variables}}
FROM (SELECT DISTINCT * FROM ({{answered_days}}))
