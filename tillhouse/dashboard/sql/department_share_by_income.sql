-- uses: sliced_lines
SELECT year_slicer, trend_slicer, income_desc, department, sum(sales_value)::DOUBLE AS total_sales,
       total_sales / nullif(sum(sum(sales_value)) OVER (PARTITION BY year_slicer, trend_slicer, income_desc), 0)::DOUBLE
           AS share
FROM sliced_lines WHERE has_demographics GROUP BY 1, 2, 3, 4
