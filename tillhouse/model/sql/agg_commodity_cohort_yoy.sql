-- uses: cohort_commodity_sales
SELECT * REPLACE (sales_y1::DOUBLE AS sales_y1, sales_y2::DOUBLE AS sales_y2),
       (sales_y2 - sales_y1)::DOUBLE AS sales_delta,
       CASE WHEN sales_y1 > 0 THEN (sales_y2 - sales_y1)::DOUBLE / sales_y1::DOUBLE END AS sales_delta_pct
FROM cohort_commodity_sales
