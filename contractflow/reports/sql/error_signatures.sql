SELECT source_system,
       (row_number() OVER (PARTITION BY source_system ORDER BY line_count DESC, signature))::INT AS place,
       * EXCLUDE (source_system)
FROM (SELECT source_system, regexp_replace(split_part(step, chr(10), 1), '[0-9]+', '#', 'g') AS signature,
             count(*) AS line_count, count(DISTINCT contract_name) AS contracts, min(execution_date) AS first_seen,
             max(execution_date) AS last_seen
      FROM run_logs
      WHERE upper(level) IN ('WARN', 'ERROR')
      GROUP BY ALL)
QUALIFY place <= 5
