-- uses: sliced_lines
SELECT year_slicer, trend_slicer, age_desc, count(DISTINCT household_key) AS active_households,
       sum(sales_value)::DOUBLE AS total_sales, total_sales / active_households AS spend_per_household
FROM sliced_lines WHERE has_demographics GROUP BY 1, 2, 3
