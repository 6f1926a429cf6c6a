-- uses: dim_product
SELECT row_number() OVER largest_first AS rank, department, sales::DOUBLE AS total_sales,
       sales::DOUBLE / all_sales AS share, (sum(sales) OVER largest_first)::DOUBLE / all_sales AS cumulative_share
FROM (SELECT department, coalesce(sum(sales_value), 0) AS sales,
             (SELECT nullif(sum(sales_value), 0)::DOUBLE FROM transaction_data) AS all_sales
      FROM transaction_data JOIN dim_product USING (product_id) GROUP BY 1)
WINDOW largest_first AS (ORDER BY sales DESC, department)
QUALIFY rank <= 10
