-- Both years per commodity, department and trend, with money still exact.
-- uses: dim_product, household_spend
SELECT commodity_desc, department, hh_trend,
       count(DISTINCT household_key) FILTER (day <= 365) AS households_y1,
       count(DISTINCT household_key) FILTER (day > 365) AS households_y2,
       coalesce(sum(sales_value) FILTER (day <= 365), 0) AS sales_y1,
       coalesce(sum(sales_value) FILTER (day > 365), 0) AS sales_y2,
       coalesce(sum(quantity) FILTER (day <= 365), 0)::BIGINT AS units_y1,
       coalesce(sum(quantity) FILTER (day > 365), 0)::BIGINT AS units_y2
FROM transaction_data JOIN dim_product USING (product_id) JOIN household_spend USING (household_key)
WHERE day BETWEEN 1 AND 730 AND has_real_category
GROUP BY 1, 2, 3
