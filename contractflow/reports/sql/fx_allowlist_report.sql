SELECT coalesce(o.contract_id, l.contract_id) AS contract_id, coalesce(o.currency, l.currency) AS currency,
       CASE WHEN l.contract_id IS NULL THEN 'dropped' WHEN o.contract_id IS NULL THEN 'never_delivered'
            ELSE 'kept' END AS status,
       coalesce(observations, 0) AS observations, coalesce(responses, 0) AS responses
FROM (SELECT contract_id, currency, count(*) AS observations, count(DISTINCT response_id) AS responses
      FROM ({{rate_observations}})
      GROUP BY ALL) o
FULL JOIN (SELECT contract_id, unnest(list_distinct(currencies)) AS currency FROM feed_contracts) l
  ON o.contract_id = l.contract_id AND o.currency = l.currency
