-- Each entry of each document's list of tables.
-- uses: readable_documents
SELECT doc_id, model_name, unnest(json_extract(model, '$.tables[*]')) AS declared FROM readable_documents
