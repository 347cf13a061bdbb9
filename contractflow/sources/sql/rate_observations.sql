SELECT response_id, contract_id, fetched_at, obs_index, base_currency, source_system,
       observation ->> '$.seriesKey.CURRENCY' AS currency,
       coalesce(list_contains(currencies, currency), false) AS allowed,
       observation ->> '$.obsDimension' AS period,
       observation ->> '$.obsValue' AS rate_text,
       CASE WHEN regexp_full_match(period, ' *\d{4}-\d\d-\d\d *') THEN try_cast(trim(period) AS DATE) END AS date,
       CASE WHEN regexp_full_match(rate_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(rate_text AS DOUBLE)) THEN try_cast(rate_text AS DOUBLE) END AS exchange_rate
FROM (SELECT response_id, contract_id, fetched_at,
             unnest(range(json_array_length(document, '$.data.observations')::BIGINT))::INT AS obs_index,
             unnest(json_extract(document, '$.data.observations[*]')) AS observation
      FROM ({{rate_answers}})
      WHERE reason IS NULL)
JOIN feed_contracts USING (contract_id)
