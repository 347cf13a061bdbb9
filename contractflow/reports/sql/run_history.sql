WITH lines AS (
    SELECT *, count(*) FILTER (WHERE step = 'JOB START')
              OVER (PARTITION BY contract_name ORDER BY execution_date, log_id) AS run
    FROM run_logs
    WHERE contract_name IS NOT NULL)
SELECT min(log_id) FILTER (WHERE step = 'JOB START') AS start_log_id, contract_name,
       min(execution_date) AS started_at, max(execution_date) AS last_seen_at,
       (epoch_us(last_seen_at) - epoch_us(started_at)) // 1000000 AS duration_seconds, count(*) AS line_count,
       count(*) FILTER (WHERE upper(level) = 'WARN') AS warnings,
       count(*) FILTER (WHERE upper(level) = 'ERROR') AS errors,
       (sum(row_count) FILTER (WHERE step = 'STAGING LOADED'))::BIGINT AS rows_staged,
       CASE WHEN bool_or(step = 'JOB END') THEN 'finished' WHEN errors > 0 THEN 'failed'
           ELSE 'unfinished' END AS outcome
FROM lines
WHERE run > 0
GROUP BY contract_name, run
