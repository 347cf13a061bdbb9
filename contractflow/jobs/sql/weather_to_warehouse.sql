-- Leaves out id
WITH winners AS (
    SELECT city, date, {{weather_variables}}, TIMESTAMP '2026-01-15 12:00:00' AS load_dts, source_system
    FROM ({{answered_days}}) JOIN feed_contracts USING (contract_id)
    WHERE length(city) <= 255 AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY fetched_at DESC, response_id DESC, day_index DESC) = 1)
SELECT * FROM winners
UNION ALL
SELECT city, date, {{weather_variables}}, load_dts, source_system
FROM ({{current_weather}}) ANTI JOIN winners USING (city, date) LEFT JOIN source_systems USING (source_id)
