WITH compared AS (
    SELECT t.contract_id, target, k.ordinal, k.column_name, k.is_nullable, f.is_nullable AS found_nullable,
           CASE WHEN lower(split_part(k.data_type, '(', 1)) IN ('int', 'float', 'date', 'datetime')
                THEN lower(split_part(k.data_type, '(', 1)) ELSE 'nvarchar' END AS expected_type,
           lower(f.data_type) AS found_type,
           EXISTS (SELECT 1 FROM catalog_columns c
                   WHERE c.table_schema = t.table_schema AND c.table_name = t.table_name) AS has_table
    FROM ({{target_tables}}) t
    JOIN contract_columns k USING (contract_id)
    LEFT JOIN catalog_columns f
      ON f.table_schema = t.table_schema AND f.table_name = t.table_name AND f.column_name = k.column_name
    WHERE column_role IN ('business_key', 'attribute', 'measure')
      AND NOT (upper(k.column_name) = 'ID' AND t.table_schema != 'dbo'))
SELECT contract_id, target, ordinal, column_name,
       CASE WHEN NOT has_table THEN 'missing_table'
            WHEN found_type IS NULL THEN 'missing_column'
            WHEN found_type != expected_type THEN 'type_mismatch'
            WHEN found_nullable != CASE WHEN is_nullable THEN 'YES' ELSE 'NO' END THEN 'nullability_mismatch'
       END AS finding,
       expected_type, found_type
FROM compared
WHERE finding IS NOT NULL
