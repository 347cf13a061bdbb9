WITH RECURSIVE rates AS MATERIALIZED ({{daily_rates}}),
walk AS (
    SELECT date, currency, base_currency AS reached, [currency] AS path, exchange_rate AS product, false AS repeats
    FROM rates
    UNION ALL
    SELECT w.date, w.currency, r.base_currency, list_append(path, r.currency), product * r.exchange_rate,
           list_contains(path, r.currency)
    FROM walk w JOIN rates r ON r.date = w.date AND r.currency = reached
    WHERE reached != 'EUR' AND NOT repeats)
SELECT date, currency,
       CASE WHEN reached = 'EUR' THEN 'resolved' WHEN repeats THEN 'circular' ELSE 'broken' END AS status,
       CASE WHEN reached = 'EUR' THEN len(path)::INT END AS hops,
       CASE WHEN reached = 'EUR' THEN product END AS rate_per_eur
FROM walk
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY date, currency)
