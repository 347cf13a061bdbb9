SELECT contract_id, source_system, stored_source_id, stored_source_id IS NULL AS is_new,
       coalesce(stored_source_id,
                (SELECT coalesce(max(source_id), 0) FROM source_systems)
                    + dense_rank() OVER (PARTITION BY stored_source_id ORDER BY source_system)) AS source_id
FROM feed_contracts
LEFT JOIN (SELECT source_system, min(source_id) AS stored_source_id FROM source_systems GROUP BY ALL)
USING (source_system)
