-- uses: income_brackets
WITH domains(table_name, column_name, allowed) AS (
    VALUES ('causal_data', 'display', ['0', '1', '2', '3', '4', '5', '6', '7', '8', '9', 'A']),
           ('causal_data', 'mailer', ['0', 'A', 'C', 'D', 'F', 'H', 'J', 'L', 'P', 'X', 'Z']),
           ('product', 'brand', ['National', 'Private']),
           ('campaign_desc', 'description', ['TypeA', 'TypeB', 'TypeC']),
           ('campaign_table', 'description', ['TypeA', 'TypeB', 'TypeC']),
           ('hh_demographic', 'age_desc', ['19-24', '25-34', '35-44', '45-54', '55-64', '65+']),
           ('hh_demographic', 'marital_status_code', ['A', 'B', 'U']),
           ('hh_demographic', 'income_desc', (SELECT list(bracket) FROM income_brackets)),
           ('hh_demographic', 'homeowner_desc',
            ['Homeowner', 'Renter', 'Probable Owner', 'Probable Renter', 'Unknown']),
           ('hh_demographic', 'hh_comp_desc',
            ['Single Female', 'Single Male', '1 Adult Kids', '2 Adults Kids', '2 Adults No Kids', 'Unknown']),
           ('hh_demographic', 'household_size_desc', ['1', '2', '3', '4', '5+']),
           ('hh_demographic', 'kid_category_desc', ['None/Unknown', '1', '2', '3+'])),
cells(table_name, column_name, value) AS (
    SELECT 'causal_data', 'display', display FROM causal_data
    UNION ALL SELECT 'causal_data', 'mailer', mailer FROM causal_data
    UNION ALL SELECT 'product', 'brand', brand FROM product
    UNION ALL SELECT 'campaign_desc', 'description', description FROM campaign_desc
    UNION ALL SELECT 'campaign_table', 'description', description FROM campaign_table
    UNION ALL SELECT 'hh_demographic', name, answer
        FROM hh_demographic UNPIVOT INCLUDE NULLS (answer FOR name IN (COLUMNS(* EXCLUDE household_key))))
SELECT table_name, column_name, count(cells.table_name) AS row_count, row_count - count(value) AS null_rows,
       count(value) FILTER (NOT list_contains(allowed, value)) AS invalid_rows,
       count(DISTINCT value) FILTER (NOT list_contains(allowed, value)) AS invalid_values,
       null_rows + invalid_rows = 0 AS passed
FROM domains LEFT JOIN cells USING (table_name, column_name) GROUP BY 1, 2
