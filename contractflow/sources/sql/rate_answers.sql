SELECT *,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status != 200 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(document, '$.data.observations') IS DISTINCT FROM 'ARRAY' THEN 'no_observations'
       END AS reason
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM fx_responses)
