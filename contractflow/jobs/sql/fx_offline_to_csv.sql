-- Leaves out source_id
SELECT contract_id, date_start + elapsed::INT AS date, nullif(currency, '') AS currency,
       nullif(base_currency, '') AS base_currency, round(0.8::DOUBLE + elapsed * 0.001::DOUBLE, 4) AS exchange_rate,
       nullif(source_system, '') AS source, TIMESTAMP '2026-01-15 12:00:00' AS load_dts
FROM (SELECT *, unnest(generate_series(0, date_end - date_start)) AS elapsed
      FROM (SELECT *, unnest(list_distinct(currencies)) AS currency FROM feed_contracts))
WHERE feed_kind = 'fx' AND base_currency IS NOT NULL
