SELECT row_id, batch_id, CASE WHEN reason IS NULL THEN 'staging' ELSE 'quarantine' END AS destination, reason,
       lost_cells
FROM (SELECT *, CASE WHEN contract_id NOT IN (SELECT contract_id FROM feed_contracts) THEN 'unknown_contract'
                     WHEN city IS NULL THEN 'null_city'
                     WHEN length(city) > 255 THEN 'long_city'
                     WHEN date IS NULL THEN 'bad_date' END AS reason
      FROM ({{typed_deliveries}}))
JOIN (SELECT row_id, (count(text) FILTER (WHERE NOT typed AND column_name != 'date'))::INT AS lost_cells
      FROM ({{delivered_cells}})
      GROUP BY row_id) USING (row_id)
