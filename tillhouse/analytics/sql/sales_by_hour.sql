-- uses: sales_lines
SELECT trans_hour, sum(sales_value)::DOUBLE AS total_sales, count(DISTINCT basket_id) AS total_baskets,
       total_sales / total_baskets AS avg_basket_value
FROM sales_lines GROUP BY 1
