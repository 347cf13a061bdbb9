SELECT contract_id, column_name,
       coalesce(sum(cells) FILTER (WHERE text IS NULL), 0)::BIGINT AS null_cells,
       coalesce(sum(cells) FILTER (WHERE typed), 0)::BIGINT AS typed_cells,
       coalesce(sum(cells) FILTER (WHERE text IS NOT NULL AND NOT typed), 0)::BIGINT AS lost_cells,
       first(text ORDER BY cells DESC, text) FILTER (WHERE text IS NOT NULL AND NOT typed) AS top_lost_text
FROM (SELECT contract_id, column_name, text, typed, count(*) AS cells FROM ({{delivered_cells}}) GROUP BY ALL)
GROUP BY contract_id, column_name
