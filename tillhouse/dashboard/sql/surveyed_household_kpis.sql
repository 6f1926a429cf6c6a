-- uses: slicer_states, sliced_lines
SELECT year_slicer, trend_slicer, count(DISTINCT household_key) AS active_households,
       sum(sales_value)::DOUBLE AS total_sales, total_sales / active_households AS spend_per_household,
       count(DISTINCT basket_id) AS total_baskets, total_sales / total_baskets AS avg_basket_value
FROM slicer_states LEFT JOIN (SELECT * FROM sliced_lines WHERE has_demographics) USING (year_slicer, trend_slicer)
GROUP BY 1, 2
