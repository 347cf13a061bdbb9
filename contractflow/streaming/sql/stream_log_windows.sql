SELECT window_start, source_system, count(*) AS line_count, count(*) FILTER (WHERE upper(level) = 'WARN') AS warnings,
       count(*) FILTER (WHERE upper(level) = 'ERROR') AS errors,
       coalesce(sum(row_count) FILTER (WHERE step = 'STAGING LOADED'), 0)::BIGINT AS rows_staged
FROM (SELECT *, time_bucket(INTERVAL 30 MINUTES, execution_date) - to_minutes(unnest([0, 30])) AS window_start
      FROM run_logs)
GROUP BY window_start, source_system
