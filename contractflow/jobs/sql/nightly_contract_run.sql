WITH routed AS (
    SELECT contract_id, feed_kind, upper(coalesce(medium, 'DB')) AS goes_to,
           CASE WHEN feed_kind NOT IN ('weather', 'fx') THEN 'unknown_kind'
                WHEN goes_to NOT IN ('DB', 'CSV') THEN 'unknown_medium'
                WHEN goes_to = 'DB' AND table_name IS NOT NULL AND lower(staging_schema) = 'stg' THEN 'loaded'
                WHEN goes_to = 'CSV' AND data_csv_file != '' THEN 'loaded'
                ELSE 'no_target' END AS outcome
    FROM feed_contracts),
answers AS (
    SELECT DISTINCT 'weather' AS feed_kind, contract_id, response_id, reason,
           CASE WHEN reason IS NULL THEN json_array_length(daily, '$.time')::BIGINT END AS yielded
    FROM ({{weather_answers}})
    UNION ALL
    SELECT 'fx', contract_id, response_id, reason, yielded
    FROM ({{rate_answers}})
    LEFT JOIN (SELECT response_id, count(*) AS yielded FROM ({{rate_observations}}) WHERE allowed GROUP BY ALL)
    USING (response_id))
SELECT r.contract_id, goes_to AS medium, outcome, count(response_id) - count(reason) AS responses_used,
       count(reason) AS responses_failed, coalesce(sum(yielded), 0)::BIGINT AS rows_fetched
FROM routed r LEFT JOIN answers a ON a.contract_id = r.contract_id AND a.feed_kind = r.feed_kind AND outcome = 'loaded'
GROUP BY r.contract_id, goes_to, outcome
