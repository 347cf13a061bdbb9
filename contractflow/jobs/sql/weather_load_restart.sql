-- Leaves out id
WITH runs AS (
    SELECT *, 1 + (received_at >= '2025-12-01')::INT + (received_at >= '2026-01-01')::INT AS run
    FROM ({{valid_deliveries}})),
winners AS (
    SELECT city, date, {{weather_variables}},
           (count(DISTINCT run) OVER (PARTITION BY city, date))::INT AS times_merged, run AS last_run
    FROM runs
    QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY received_at DESC, row_id DESC) = 1)
SELECT * FROM winners
UNION ALL
SELECT city, date, {{weather_variables}}, 0, 0 FROM ({{current_weather}}) ANTI JOIN winners USING (city, date)
