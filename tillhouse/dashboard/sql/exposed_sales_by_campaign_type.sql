-- uses: sliced_lines, observed_mailings
SELECT year_slicer, trend_slicer, campaign_type, count(DISTINCT household_key) AS active_households,
       sum(sales_value)::DOUBLE AS total_sales, total_sales / active_households AS spend_per_household
FROM sliced_lines
JOIN (SELECT DISTINCT household_key, coalesce(campaign_type, '(unknown)') AS campaign_type FROM observed_mailings)
    USING (household_key)
GROUP BY 1, 2, 3
