SELECT response_id, obs_index, date, currency, base_currency, exchange_rate, fetched_at
FROM ({{rate_observations}})
WHERE allowed
