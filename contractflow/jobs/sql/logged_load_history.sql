-- Leaves out start_log_id
WITH received AS (
    SELECT contract_id, count(DISTINCT row_id) AS rows_received
    FROM weather_raw SEMI JOIN feed_contracts USING (contract_id) GROUP BY ALL),
staged AS (
    SELECT contract_id, row_number() OVER (PARTITION BY city, date ORDER BY received_at DESC, row_id DESC) = 1 AS wins
    FROM ({{valid_deliveries}}) SEMI JOIN feed_contracts USING (contract_id))
SELECT contract_id, attempt, rows_received, count(wins) AS rows_staged,
       CASE WHEN attempt = 2 THEN count(*) FILTER (wins) END AS rows_merged, last_step, outcome
FROM received LEFT JOIN staged USING (contract_id),
     (VALUES (1, 'STAGING LOADED', 'unfinished'), (2, 'JOB END', 'finished')) t(attempt, last_step, outcome)
GROUP BY contract_id, attempt, rows_received, last_step, outcome
