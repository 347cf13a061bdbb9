SELECT row_id, batch_id, contract_id, received_at, source, city, latitude, longitude, {{weather_casts}}
FROM weather_raw
