-- uses: readable_documents
SELECT doc_id, model_name, entry ->> 'from' AS from_table, entry ->> 'fromColumn' AS from_column,
       entry ->> 'to' AS to_table, entry ->> 'toColumn' AS to_column, entry ->> 'cardinality' AS cardinality,
       entry ->> 'crossFilter' AS cross_filter, coalesce(entry ->> '/$comment', '') AS comment
FROM (SELECT doc_id, model_name, unnest(json_extract(model, '$.relationships[*]')) AS entry FROM readable_documents)
