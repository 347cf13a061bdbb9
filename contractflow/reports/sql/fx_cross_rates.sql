WITH rates AS ({{daily_rates}}),
listed AS (SELECT contract_id, unnest(currencies) AS currency FROM feed_contracts)
SELECT from_currency, to_currency, f.date, f.base_currency, t.exchange_rate / f.exchange_rate AS cross_rate
FROM (SELECT DISTINCT a.currency AS from_currency, b.currency AS to_currency
      FROM listed a JOIN listed b ON a.contract_id = b.contract_id AND a.currency < b.currency)
JOIN rates f ON f.currency = from_currency
JOIN rates t ON t.currency = to_currency AND t.date = f.date AND t.base_currency = f.base_currency
