-- uses: sales_lines
SELECT basket_id, household_key, day, store_id, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
       sum(quantity)::BIGINT AS units, coalesce(sum(sales_value), 0)::DOUBLE AS sales,
       coalesce(sum(total_disc), 0)::DOUBLE AS total_disc, coalesce(sum(gross_sales), 0)::DOUBLE AS gross_sales
FROM sales_lines GROUP BY 1, 2, 3, 4
