SELECT date, currency, base_currency, exchange_rate
FROM ({{current_rates}})
WHERE isfinite(exchange_rate) AND exchange_rate > 0
