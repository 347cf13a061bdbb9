WITH declared AS (
    SELECT contract_id, column_name,
           CASE WHEN lower(split_part(data_type, '(', 1)) IN ('int', 'float', 'date', 'datetime')
                THEN lower(split_part(data_type, '(', 1)) ELSE 'string' END AS base_type
    FROM contract_columns
    WHERE column_role IN ('attribute', 'measure')
    QUALIFY ordinal = min(ordinal) OVER (PARTITION BY contract_id, column_name)),
-- Cells are cut from the body's text, because the JSON functions would respell numbers.
tokens AS (
    SELECT response_id, column_name, base_type,
           unnest(range(json_array_length(daily, '$.time')::BIGINT))::INT AS day_index,
           unnest(regexp_extract_all(
               regexp_extract(body, '"' || regexp_escape(column_name) || '"\s*:\s*\[(("([^"\\]|\\.)*"|[^"\]])*)\]', 1),
               '"([^"\\]|\\.)*"|[^,\s]+')) AS token
    FROM (SELECT DISTINCT * FROM ({{weather_answers}}) WHERE reason IS NULL) JOIN declared USING (contract_id)),
cells AS (SELECT *, CASE WHEN token LIKE '"%' THEN token ->> '$' ELSE nullif(token, 'null') END AS text FROM tokens)
SELECT response_id, day_index, column_name, base_type, int_value, float_value, time_value, text_value
FROM ({{declared_cells}})
