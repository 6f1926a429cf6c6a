-- uses: dim_product, household_spend
SELECT department, hh_trend, y1::DOUBLE AS sales_y1, y2::DOUBLE AS sales_y2, (y2 - y1)::DOUBLE AS sales_delta,
       CASE WHEN y1 > 0 THEN (y2 - y1)::DOUBLE / y1::DOUBLE END AS sales_delta_pct
FROM (SELECT department, hh_trend,
             coalesce(sum(sales_value) FILTER (day <= 365), 0) AS y1,
             coalesce(sum(sales_value) FILTER (day > 365), 0) AS y2
      FROM transaction_data JOIN dim_product USING (product_id) JOIN household_spend USING (household_key)
      WHERE day BETWEEN 1 AND 730
      GROUP BY 1, 2)
