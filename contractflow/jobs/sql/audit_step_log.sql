SELECT batch_id, contract_id, step, TIMESTAMP '2026-01-15 12:00:00' AS execution_date, level,
       coalesce(contract_name, 'N/A') AS contract_name, coalesce(source_system, 'N/A') AS source_system, row_count
FROM (SELECT batch_id, contract_id, count(*) AS received,
             count(*) FILTER (WHERE length(city) <= 255 AND date IS NOT NULL) AS staged
      FROM ({{typed_deliveries}})
      GROUP BY ALL)
LEFT JOIN feed_contracts USING (contract_id),
LATERAL (VALUES ('received', 'INFO', received),
                ('rejected', CASE WHEN staged < received THEN 'WARN' ELSE 'INFO' END, received - staged),
                ('staged', CASE WHEN staged = 0 THEN 'ERROR' ELSE 'INFO' END, staged)) AS steps (step, level, row_count)
