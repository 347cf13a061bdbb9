SELECT response_id, contract_id, fetched_at, day_index, city, latitude, longitude, station_note, {{weather_casts}}
FROM (SELECT response_id, contract_id, fetched_at, city, latitude, longitude,
             unnest(range(json_array_length(daily, '$.time')::BIGINT))::INT AS day_index,
             unnest(daily ->> '$.time[*]') AS date,
             unnest(daily ->> '$.weather_code[*]') AS weather_code,
             unnest(daily ->> '$.temperature_2m_max[*]') AS temperature_2m_max,
             unnest(daily ->> '$.temperature_2m_min[*]') AS temperature_2m_min,
             unnest(daily ->> '$.temperature_2m_mean[*]') AS temperature_2m_mean,
             unnest(daily ->> '$.precipitation_sum[*]') AS precipitation_sum,
             unnest(daily ->> '$.rain_sum[*]') AS rain_sum,
             unnest(daily ->> '$.snowfall_sum[*]') AS snowfall_sum,
             unnest(daily ->> '$.sunrise[*]') AS sunrise,
             unnest(daily ->> '$.sunset[*]') AS sunset,
             unnest(daily ->> '$.daylight_duration[*]') AS daylight_duration,
             unnest(daily ->> '$.wind_speed_10m_max[*]') AS wind_speed_10m_max,
             unnest(daily ->> '$.wind_gusts_10m_max[*]') AS wind_gusts_10m_max,
             unnest(daily ->> '$.station_note[*]') AS station_note
      FROM ({{weather_answers}})
      WHERE reason IS NULL)
