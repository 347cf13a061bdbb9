WITH failures AS (
    SELECT source_system, fetched_at, http_status,
           fetched_at > lag(fetched_at)
               OVER (PARTITION BY source_system ORDER BY fetched_at) + INTERVAL 10 MINUTES AS opens
    FROM (SELECT DISTINCT * FROM weather_responses) JOIN feed_contracts USING (contract_id)
    WHERE http_status IS DISTINCT FROM 200)
SELECT source_system, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure, count(*) AS failures,
       count(*) FILTER (WHERE http_status = 429) AS throttled, count(*) - count(http_status) AS timeouts
FROM (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY source_system ORDER BY fetched_at) AS outage
      FROM failures)
GROUP BY source_system, outage
