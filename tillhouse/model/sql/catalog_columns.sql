-- uses: declared_tables
SELECT doc_id, model_name, declared ->> 'name' AS table_name, entry ->> 'name' AS column_name,
       entry ->> 'type' AS data_type, coalesce(entry ->> 'description', '') AS description
FROM (SELECT *, unnest(json_extract(declared, '$.columns[*]')) AS entry FROM declared_tables)
