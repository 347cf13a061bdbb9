SELECT city, date, row_id, fact_id,
       CASE WHEN fact_id IS NULL THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS action,
       CASE WHEN action = 'update' THEN differing ELSE '' END AS changed_columns
FROM (SELECT city, date, row_id, id AS fact_id, concat_ws(',',
          CASE WHEN w.weather_code IS DISTINCT FROM f.weather_code THEN 'weather_code' END,
          CASE WHEN w.temperature_2m_max IS DISTINCT FROM f.temperature_2m_max THEN 'temperature_2m_max' END,
          CASE WHEN w.temperature_2m_min IS DISTINCT FROM f.temperature_2m_min THEN 'temperature_2m_min' END,
          CASE WHEN w.temperature_2m_mean IS DISTINCT FROM f.temperature_2m_mean THEN 'temperature_2m_mean' END,
          CASE WHEN w.precipitation_sum IS DISTINCT FROM f.precipitation_sum THEN 'precipitation_sum' END,
          CASE WHEN w.rain_sum IS DISTINCT FROM f.rain_sum THEN 'rain_sum' END,
          CASE WHEN w.snowfall_sum IS DISTINCT FROM f.snowfall_sum THEN 'snowfall_sum' END,
          CASE WHEN w.sunrise IS DISTINCT FROM f.sunrise THEN 'sunrise' END,
          CASE WHEN w.sunset IS DISTINCT FROM f.sunset THEN 'sunset' END,
          CASE WHEN w.daylight_duration IS DISTINCT FROM f.daylight_duration THEN 'daylight_duration' END,
          CASE WHEN w.wind_speed_10m_max IS DISTINCT FROM f.wind_speed_10m_max THEN 'wind_speed_10m_max' END,
          CASE WHEN w.wind_gusts_10m_max IS DISTINCT FROM f.wind_gusts_10m_max THEN 'wind_gusts_10m_max' END
      ) AS differing
      FROM ({{winning_deliveries}}) w LEFT JOIN ({{current_weather}}) f USING (city, date))
