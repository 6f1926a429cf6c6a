-- Each commodity's two years within each cohort, added up over departments.
-- uses: cohort_commodity_sales
SELECT commodity_desc, hh_trend, sum(sales_y1) AS y1, sum(sales_y2) AS y2,
       (y2 - y1)::DOUBLE / nullif(y1, 0)::DOUBLE AS growth
FROM cohort_commodity_sales GROUP BY 1, 2
