SELECT event_id, event_date, e.currency, CASE WHEN event_date - date <= 7 THEN date END AS rate_date,
       CASE WHEN event_date - date <= 7 THEN r.exchange_rate END AS exchange_rate,
       CASE WHEN event_date - date <= 7 AND isfinite(value) THEN value * r.exchange_rate END AS converted_value
FROM (SELECT event_id, ts::DATE AS event_date, value, unnest(['USD', 'GBP']) AS currency FROM events) e
ASOF LEFT JOIN (SELECT * FROM ({{daily_rates}}) WHERE base_currency = 'EUR') r
  ON r.currency = e.currency AND r.date <= e.event_date
