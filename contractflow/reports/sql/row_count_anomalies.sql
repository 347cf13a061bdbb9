SELECT *, CASE WHEN usual_rows IS NULL THEN 'no_history' WHEN row_count < usual_rows / 2 THEN 'low'
               WHEN row_count > 2 * usual_rows THEN 'high' ELSE 'normal' END AS verdict
FROM (SELECT log_id, contract_name, execution_date, row_count,
             CASE WHEN count(*) OVER recent >= 3 THEN median(row_count::DOUBLE) OVER recent END AS usual_rows
      FROM run_logs
      WHERE step = 'STAGING LOADED' AND contract_name IS NOT NULL AND row_count IS NOT NULL
      WINDOW recent AS (
          PARTITION BY contract_name ORDER BY execution_date, log_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
