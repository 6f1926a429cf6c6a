-- uses: sliced_lines
SELECT year_slicer, trend_slicer, week_no, (sum(sales_value) FILTER (exposed))::DOUBLE AS exposed_sales,
       (sum(sales_value) FILTER (NOT exposed))::DOUBLE AS unexposed_sales
FROM sliced_lines WHERE week_no IS NOT NULL GROUP BY ALL
