-- Every line of every delivered file as a list of unquoted fields; line 1 is the header.
SELECT file_id, delivered_at, line_no, line,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM (SELECT file_id, delivered_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
      FROM (SELECT *, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
            FROM transaction_files))
