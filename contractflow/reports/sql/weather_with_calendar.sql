SELECT response_id, day_index, city, latitude, longitude, date, {{weather_variables}}, week, iso_week, is_weekend,
       atr_week
FROM (SELECT *, {{calendar_attributes}} FROM (SELECT DISTINCT *, date AS date_id FROM ({{answered_days}})))
