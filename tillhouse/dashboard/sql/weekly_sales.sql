-- uses: sliced_lines
SELECT year_slicer, trend_slicer, week_no, sum(sales_value)::DOUBLE AS total_sales,
       count(DISTINCT household_key) AS active_households
FROM sliced_lines WHERE week_no IS NOT NULL GROUP BY ALL
