-- uses: declared_tables
SELECT doc_id, model_name, declared ->> 'name' AS table_name, entry ->> 'name' AS hierarchy_name,
       generate_subscripts(json_extract_string(entry, '$.levels[*]'), 1) AS level_order,
       unnest(json_extract_string(entry, '$.levels[*]')) AS level_column
FROM (SELECT *, unnest(json_extract(declared, '$.hierarchies[*]')) AS entry FROM declared_tables)
