WITH answers AS (SELECT DISTINCT response_id, contract_id, fetched_at, daily
      FROM ({{weather_answers}}) WHERE reason IS NULL),
sent AS (SELECT response_id, contract_id, fetched_at, unnest(json_keys(daily)) AS column_name FROM answers),
declared AS (
    SELECT response_id, contract_id, fetched_at, column_name
    FROM answers JOIN contract_columns USING (contract_id)
    WHERE column_role IN ('attribute', 'measure'))
SELECT contract_id, column_name, finding, count(*) AS responses, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen
FROM (SELECT *, 'missing' AS finding FROM (SELECT * FROM declared EXCEPT SELECT * FROM sent)
      UNION ALL
      SELECT *, 'extra' FROM (SELECT * FROM sent EXCEPT SELECT * FROM declared))
WHERE column_name NOT IN ('time', 'date', 'city', 'latitude', 'longitude')
GROUP BY ALL
