-- Each sales line under every slicer state that shows it, with its household, product and calendar.
-- uses: dim_household, dim_product, dim_date, observed_mailings
WITH described AS MATERIALIZED (
    SELECT household_key, basket_id, product_id, sales_value, line.week_no AS booked_week, dim_date.week_no,
           year_label, hh_trend, has_demographics, income_desc, hh_comp_desc, age_desc, received_any_campaign,
           coalesce(department, '(unknown)') AS department, commodity_desc, has_real_category,
           household_key IN (SELECT household_key FROM observed_mailings) AS exposed
    FROM transaction_data AS line JOIN dim_household USING (household_key)
    LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_date ON day = day_idx)
SELECT 'All' AS year_slicer, 'All' AS trend_slicer, * FROM described
UNION ALL SELECT 'All', hh_trend, * FROM described
UNION ALL SELECT year_label, 'All', * FROM described WHERE year_label IS NOT NULL
UNION ALL SELECT year_label, hh_trend, * FROM described WHERE year_label IS NOT NULL
