SELECT contract_name, load_date, coalesce(logged, 0) AS logged_rows, coalesce(landed, 0) AS landed_rows,
       landed_rows - logged_rows AS difference,
       CASE WHEN logged IS NULL THEN 'not_logged' WHEN landed IS NULL THEN 'not_landed'
            WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM (SELECT contract_name, execution_date::DATE AS load_date, coalesce(sum(row_count), 0)::BIGINT AS logged
      FROM run_logs
      WHERE step = 'BATCH RECEIVED' AND contract_name IS NOT NULL
      GROUP BY ALL)
FULL JOIN (SELECT contract_name, received_at::DATE AS load_date, count(*) AS landed
           FROM (SELECT DISTINCT * FROM weather_raw) JOIN feed_contracts USING (contract_id)
           GROUP BY ALL)
USING (contract_name, load_date)
