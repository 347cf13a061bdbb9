WITH declared AS (
    SELECT *, column_role = 'business_key' AS is_key,
           CASE WHEN lower(split_part(data_type, '(', 1)) IN ('int', 'float', 'date', 'datetime')
                THEN lower(split_part(data_type, '(', 1)) ELSE 'string' END AS base_type
    FROM contract_columns
    WHERE column_role IN ('business_key', 'attribute', 'measure')
    QUALIFY ordinal = min(ordinal) OVER (PARTITION BY contract_id, column_name)),
feeds AS (
    SELECT contract_id, feed_kind, table_name,
           CASE WHEN feed_kind NOT IN ('weather', 'fx') THEN 'unknown_kind'
                WHEN table_name IS NULL THEN 'no_table_name'
                WHEN bool_or(is_key) THEN 'loaded'
                ELSE 'no_business_key' END AS status,
           coalesce(string_agg(column_name, ',' ORDER BY ordinal) FILTER (WHERE is_key), '') AS business_keys,
           count(column_name)::INT AS column_count
    FROM feed_contracts LEFT JOIN declared USING (contract_id)
    GROUP BY contract_id, feed_kind, table_name),
failed AS (
    SELECT 'weather' AS feed_kind, contract_id, response_id FROM ({{weather_answers}}) WHERE reason IS NOT NULL
    UNION
    SELECT 'fx', contract_id, response_id FROM ({{rate_answers}}) WHERE reason IS NOT NULL),
cells AS (
    SELECT 'weather' AS feed_kind, response_id, place, declared.*,
           CASE column_name WHEN 'city' THEN city WHEN 'latitude' THEN latitude::VARCHAR
                WHEN 'longitude' THEN longitude::VARCHAR WHEN 'date' THEN day ELSE member END AS text
    FROM (SELECT response_id, contract_id, column_name, city, latitude, longitude,
                 unnest(range(json_array_length(daily, '$.time')::BIGINT)) AS place,
                 unnest(daily ->> '$.time[*]') AS day,
                 unnest(json_extract(daily, '$."' || column_name || '"') ->> '$[*]') AS member
          FROM (SELECT DISTINCT * FROM ({{weather_answers}}) WHERE reason IS NULL) JOIN declared USING (contract_id))
    JOIN declared USING (contract_id, column_name)
    UNION ALL
    SELECT 'fx', response_id, obs_index, declared.*,
           CASE column_name WHEN 'date' THEN period WHEN 'currency' THEN currency
                WHEN 'base_currency' THEN base_currency WHEN 'exchange_rate' THEN rate_text END
    FROM ({{rate_observations}}) JOIN declared USING (contract_id)
    WHERE allowed),
records AS (
    SELECT feed_kind, contract_id, list(typed ORDER BY ordinal) FILTER (WHERE is_key) AS business_key,
           bool_and(CASE WHEN typed IS NULL THEN is_nullable AND NOT is_key ELSE length(typed) <= 255 END) AS sound
    FROM (SELECT *, coalesce(int_value::VARCHAR, (float_value + 0.0)::VARCHAR, time_value::VARCHAR, text_value) AS typed
          FROM ({{declared_cells}}))
    GROUP BY feed_kind, contract_id, response_id, place)
SELECT f.contract_id, table_name, status, business_keys, column_count,
       (SELECT count(*) FROM failed x
        WHERE x.contract_id = f.contract_id AND x.feed_kind = f.feed_kind AND status = 'loaded') AS responses_failed,
       count(*) FILTER (WHERE NOT sound) AS rows_rejected, count(*) FILTER (WHERE sound) AS rows_staged,
       count(DISTINCT business_key) FILTER (WHERE sound) AS final_rows
FROM feeds f LEFT JOIN records r ON r.contract_id = f.contract_id AND r.feed_kind = f.feed_kind AND status = 'loaded'
GROUP BY f.contract_id, f.feed_kind, table_name, status, business_keys, column_count
