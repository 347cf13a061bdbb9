SELECT *,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status != 200 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(daily) IS DISTINCT FROM 'OBJECT' THEN 'no_daily'
            WHEN json_type(daily, '$.time') IS DISTINCT FROM 'ARRAY' THEN 'no_time'
            WHEN NOT list_bool_and([
                json_type(member) = 'ARRAY' AND json_array_length(member) = json_array_length(daily, '$.time')
                FOR member IN json_extract(daily, '$.*')
            ]) THEN 'unequal_lengths' END AS reason
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document, json_extract(document, '$.daily') AS daily
      FROM weather_responses)
