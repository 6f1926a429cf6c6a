-- uses: sliced_lines, income_brackets
SELECT year_slicer, trend_slicer, income_desc, count(DISTINCT household_key) AS active_households,
       sum(sales_value)::DOUBLE AS total_sales, total_sales / active_households AS spend_per_household,
       coalesce(min(place), 13) AS income_order
FROM sliced_lines LEFT JOIN income_brackets ON bracket = income_desc WHERE has_demographics GROUP BY 1, 2, 3
