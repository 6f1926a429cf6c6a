-- uses: dim_household
SELECT count(DISTINCT household_key) AS households,
       count(DISTINCT household_key) FILTER (has_demographics) AS surveyed_households,
       surveyed_households / nullif(households, 0) AS coverage,
       (sum(sales_value) FILTER (has_demographics))::DOUBLE AS total_sales,
       count(DISTINCT basket_id) FILTER (has_demographics) AS total_baskets,
       total_sales / surveyed_households AS spend_per_household, total_sales / total_baskets AS avg_basket_value
FROM transaction_data JOIN dim_household USING (household_key)
