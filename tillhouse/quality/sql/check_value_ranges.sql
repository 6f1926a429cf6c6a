-- uses: fact_transactions
SELECT column_name, low::DOUBLE AS allowed_min, high::DOUBLE AS allowed_max,
       min(value) AS actual_min, max(value) AS actual_max,
       count(*) FILTER (value < low) AS rows_below, count(*) FILTER (value > high) AS rows_above,
       count(cells.column_name) - count(value) AS null_rows, rows_below + rows_above = 0 AS passed
FROM (VALUES ('day', 1, 711), ('week_no', 1, 102), ('sales_value', 0, 840), ('quantity', 0, 89638),
             ('trans_hour', 0, 23)) AS ranges(column_name, low, high)
LEFT JOIN (SELECT unnest(['day', 'week_no', 'sales_value', 'quantity', 'trans_hour']) AS column_name,
                  unnest([day, week_no, sales_value, quantity, trans_hour]) AS value
           FROM fact_transactions) AS cells USING (column_name)
GROUP BY 1, 2, 3
