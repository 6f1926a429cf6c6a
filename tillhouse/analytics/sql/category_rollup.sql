-- uses: dim_product
SELECT (3 - bit_count(grouping(p.department, p.commodity_desc, p.sub_commodity_desc)))::BIGINT AS level,
       coalesce(p.department, '(all)') AS department, coalesce(p.commodity_desc, '(all)') AS commodity_desc,
       coalesce(p.sub_commodity_desc, '(all)') AS sub_commodity_desc, sum(sales_value)::DOUBLE AS total_sales,
       (sum(sales_value) FILTER (day BETWEEN 1 AND 365))::DOUBLE AS sales_y1,
       (sum(sales_value) FILTER (day BETWEEN 366 AND 711))::DOUBLE AS sales_y2,
       sum(quantity)::BIGINT AS total_units, count(DISTINCT basket_id) AS total_baskets,
       count(DISTINCT household_key) AS active_households
FROM transaction_data JOIN dim_product AS p USING (product_id)
WHERE has_real_category
GROUP BY ROLLUP (p.department, p.commodity_desc, p.sub_commodity_desc)
HAVING count(*) > 0
