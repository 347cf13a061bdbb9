SELECT contract_id, city, start_date, end_date, count(DISTINCT response_id) AS attempts,
       min(fetched_at) AS first_attempt, max(fetched_at) AS last_attempt,
       first(http_status ORDER BY fetched_at DESC, response_id DESC) AS last_status
FROM ({{weather_answers}})
GROUP BY contract_id, city, start_date, end_date
HAVING count(reason) = count(*)
