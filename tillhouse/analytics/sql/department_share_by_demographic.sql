-- uses: surveyed_answers
SELECT attribute, value, coalesce(department, '(unknown)') AS department, sum(sales_value)::DOUBLE AS total_sales,
       total_sales / nullif(sum(sum(sales_value)) OVER (PARTITION BY attribute, value), 0)::DOUBLE AS share
FROM surveyed_answers JOIN transaction_data USING (household_key) LEFT JOIN product USING (product_id)
WHERE attribute IN ('income_desc', 'hh_comp_desc')
GROUP BY 1, 2, 3
