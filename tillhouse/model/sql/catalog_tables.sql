-- uses: declared_tables
SELECT doc_id, model_name, declared ->> 'name' AS table_name, declared ->> 'source' AS source_file,
       declared ->> 'kind' AS kind, declared ->> 'grain' AS grain, declared ->> 'primaryKey' AS primary_key,
       (declared ->> 'rowCount')::BIGINT AS row_count,
       coalesce((declared ->> 'isStorytellingTable')::BOOLEAN, false) AS is_storytelling_table,
       coalesce(declared ->> '/$comment', '') AS comment
FROM declared_tables
