-- Leaves out id
WITH winners AS (SELECT city, date, {{weather_variables}}, received_at AS load_dts, row_id
      FROM ({{winning_deliveries}}))
SELECT * FROM winners
UNION ALL
SELECT city, date, {{weather_variables}}, load_dts, NULL FROM ({{current_weather}}) ANTI JOIN winners USING (city, date)
