-- uses: household_category_trends
SELECT category AS commodity_desc, trend, count(*) AS households, sum(y1)::DOUBLE AS sales_y1,
       sum(y2)::DOUBLE AS sales_y2, sum(y2 - y1)::DOUBLE / nullif(sum(y1), 0)::DOUBLE AS growth
FROM household_category_trends WHERE kind = 'commodity' GROUP BY 1, 2
