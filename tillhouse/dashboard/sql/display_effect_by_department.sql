-- uses: sliced_product_weeks
SELECT year_slicer, trend_slicer, department, on_display_any_store, count(*) AS product_weeks,
       sum(sales)::DOUBLE AS total_sales, total_sales / product_weeks AS mean_sales
FROM sliced_product_weeks GROUP BY 1, 2, 3, 4
