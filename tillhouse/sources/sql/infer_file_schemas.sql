-- uses: delivered_fields
WITH headers AS (
    SELECT file_id, len(fields) AS width, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
    FROM delivered_fields WHERE line_no = 1 AND line <> ''),
cells AS (
    SELECT headers.*, nullif(fields[column_no], '') AS text
    FROM headers
    LEFT JOIN delivered_fields AS later ON later.file_id = headers.file_id AND line_no > 1 AND len(fields) = width)
SELECT file_id, column_no, column_name,
       CASE WHEN count(text) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]{1,18}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')) THEN 'number'
            ELSE 'text' END AS inferred_type,
       count(text) AS value_count
FROM cells GROUP BY 1, 2, 3
