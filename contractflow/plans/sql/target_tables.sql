SELECT *
FROM (SELECT contract_id, 'staging' AS target, lower(staging_schema) AS table_schema, table_name FROM feed_contracts
      UNION ALL
      SELECT contract_id, 'final', lower(final_schema), table_name FROM feed_contracts)
WHERE table_schema IS NOT NULL AND table_name IS NOT NULL
