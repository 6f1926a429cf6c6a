-- uses: sliced_lines
SELECT year_slicer, trend_slicer, hh_comp_desc, count(DISTINCT basket_id) AS total_baskets,
       sum(sales_value)::DOUBLE AS total_sales, total_sales / total_baskets AS avg_basket_value
FROM sliced_lines WHERE has_demographics GROUP BY 1, 2, 3
