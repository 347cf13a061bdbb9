WITH turns AS (
    SELECT *, row_number() OVER (request ORDER BY fetched_at, response_id) AS turn, count(*) OVER request AS recorded
    FROM (SELECT DISTINCT * FROM weather_responses)
    WINDOW request AS (PARTITION BY contract_id, city, start_date, end_date))
SELECT contract_id, city, start_date, end_date, turn::INT AS calls, response_id, http_status,
       CASE WHEN http_status = 200 THEN 'ok' ELSE 'failed' END AS outcome, strlen(body) AS body_bytes
FROM turns
WHERE turn = least(recorded, 3) OR (http_status != 429 AND http_status NOT BETWEEN 500 AND 599)
QUALIFY turn = min(turn) OVER (PARTITION BY contract_id, city, start_date, end_date)
