-- uses: surveyed_answers, income_brackets
SELECT attribute, value, CASE WHEN attribute = 'income_desc' THEN coalesce(min(place), 13) END AS income_order,
       count(DISTINCT household_key) AS households, households < 10 AS small_sample,
       sum(sales_value)::DOUBLE AS total_sales, count(DISTINCT basket_id) AS total_baskets,
       total_sales / households AS spend_per_household, total_sales / total_baskets AS avg_basket_value,
       sum(quantity) / total_baskets AS avg_basket_units
FROM surveyed_answers JOIN transaction_data USING (household_key) LEFT JOIN income_brackets ON bracket = value
GROUP BY 1, 2
