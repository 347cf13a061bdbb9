SELECT response_id, contract_id, fetched_at, http_status, reason FROM ({{rate_answers}}) WHERE reason IS NOT NULL
