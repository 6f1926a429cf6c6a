-- The model documents that are one complete JSON object.
SELECT doc_id, model ->> 'name' AS model_name, model
FROM (SELECT doc_id, TRY_CAST(body AS JSON) AS model FROM model_documents)
WHERE json_type(model) = 'OBJECT'
