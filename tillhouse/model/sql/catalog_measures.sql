-- uses: readable_documents
SELECT doc_id, model_name, entry ->> 'name' AS measure_name, entry ->> 'table' AS host_table,
       entry ->> 'expression' AS expression, coalesce(entry ->> 'format', '') AS format_string,
       coalesce(entry ->> 'description', '') AS description,
       CASE WHEN regexp_matches(lower(measure_name), 'y1|y2|yoy') THEN 'YoY'
            WHEN regexp_matches(lower(measure_name), 'lift|exposed|redeem|redemption') THEN 'Marketing'
            WHEN regexp_matches(lower(measure_name), 'display|mailer') THEN 'Promotion'
            WHEN regexp_matches(lower(measure_name), 'growing|declining|trend') THEN 'Cohort'
            WHEN regexp_matches(lower(measure_name), 'discount') THEN 'Discount'
            ELSE 'Headline' END AS category
FROM (SELECT doc_id, model_name, unnest(json_extract(model, '$.measures[*]')) AS entry FROM readable_documents)
