WITH targets AS (SELECT * FROM ({{target_tables}}) ANTI JOIN catalog_columns USING (table_schema, table_name)),
laid_out AS (
    SELECT targets.*, list_position(['business_key', 'attribute', 'measure'], column_role) AS place,
           ordinal AS declared, column_name,
           CASE WHEN lower(split_part(data_type, '(', 1)) IN ('int', 'float', 'date', 'datetime')
                THEN upper(split_part(data_type, '(', 1)) ELSE 'NVARCHAR(255)' END AS sql_type,
           is_nullable
    FROM targets JOIN contract_columns USING (contract_id)
    WHERE column_role IN ('business_key', 'attribute', 'measure')
    UNION ALL SELECT *, 0, 0, 'ID', 'INT', false FROM targets WHERE table_schema = 'dbo'
    UNION ALL SELECT *, 4, 0, 'load_dts', 'DATETIME2(7)', false FROM targets WHERE table_schema = 'dbo'
    UNION ALL SELECT *, 5, 0, 'SourceID', 'INT', false FROM targets WHERE table_schema = 'dbo'
    UNION ALL SELECT *, 4, 0, 'source', 'NVARCHAR(255)', false FROM targets WHERE table_schema = 'stg')
SELECT contract_id, target,
       (row_number() OVER (PARTITION BY contract_id, target ORDER BY place, declared))::INT AS ordinal,
       table_schema, table_name, column_name, sql_type, is_nullable
FROM laid_out
