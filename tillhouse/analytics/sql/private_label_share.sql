-- uses: dim_product
SELECT department, coalesce(sum(sales_value), 0)::DOUBLE AS total_sales,
       coalesce(sum(sales_value) FILTER (is_private_brand), 0)::DOUBLE AS private_sales,
       private_sales / nullif(total_sales, 0) AS sales_share, count(DISTINCT household_key) AS households,
       count(DISTINCT household_key) FILTER (is_private_brand) AS private_households,
       private_households / households AS household_share
FROM transaction_data JOIN dim_product USING (product_id) GROUP BY 1
