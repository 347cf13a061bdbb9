SELECT log_id, contract_name, execution_date AS started_at, execution_date + INTERVAL 1 HOUR AS deadline
FROM run_logs s
WHERE step = 'JOB START' AND contract_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM run_logs e
                  WHERE e.step = 'JOB END' AND e.contract_name = s.contract_name
                    AND e.execution_date BETWEEN s.execution_date AND s.execution_date + INTERVAL 1 HOUR)
