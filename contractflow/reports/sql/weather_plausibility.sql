SELECT id, rule, city, date
FROM (SELECT id, city, date, sunrise, sunset,
             CASE WHEN isfinite(COLUMNS('_(max|min|mean|sum|duration)$'))
                 THEN COLUMNS('_(max|min|mean|sum|duration)$') END
      FROM weather_facts),
     LATERAL (VALUES ('temperature_order', temperature_2m_min > temperature_2m_max
                                           OR temperature_2m_mean
                                               NOT BETWEEN temperature_2m_min AND temperature_2m_max),
                     ('negative_amount', least(precipitation_sum, rain_sum, snowfall_sum) < 0),
                     ('rain_over_total', rain_sum > precipitation_sum),
                     ('gust_below_wind', wind_gusts_10m_max < wind_speed_10m_max),
                     ('sun_order', sunset < sunrise),
                     ('daylight_range', daylight_duration < 0 OR daylight_duration > 86400)) AS rules (rule, broken)
WHERE broken
