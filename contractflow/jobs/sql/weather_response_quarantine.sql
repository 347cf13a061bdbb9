SELECT DISTINCT response_id, contract_id, city, fetched_at, http_status, reason
FROM ({{weather_answers}})
WHERE reason IS NOT NULL
