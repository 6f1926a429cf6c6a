-- uses: observed_mailings
SELECT (day + 6) // 7 AS week_no, sum(sales_value)::DOUBLE AS total_sales,
       count(DISTINCT household_key) AS active_households,
       (sum(sales_value) FILTER (exposed))::DOUBLE AS exposed_sales,
       (sum(sales_value) FILTER (NOT exposed))::DOUBLE AS unexposed_sales
FROM (SELECT *, household_key IN (SELECT household_key FROM observed_mailings) AS exposed FROM transaction_data)
WHERE day BETWEEN 1 AND 711 GROUP BY 1
