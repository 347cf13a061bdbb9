SELECT city, date, {{weather_variables}}
FROM (SELECT city, date, weather_code, sunrise, sunset,
             CASE WHEN isfinite(COLUMNS('_(max|min|mean|sum|duration)$'))
                  THEN COLUMNS('_(max|min|mean|sum|duration)$') END
      FROM ({{current_weather}}))
