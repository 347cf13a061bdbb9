SELECT 'raw' AS origin, row_id AS origin_id, city, latitude, longitude, date, {{weather_variables}}, source,
       NULL::VARCHAR AS station_note
FROM ({{typed_deliveries}})
UNION ALL
SELECT 'response', response_id, city, latitude, longitude, date, {{weather_variables}}, NULL, station_note
FROM ({{answered_days}})
