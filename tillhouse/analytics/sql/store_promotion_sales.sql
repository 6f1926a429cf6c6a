SELECT store_id, coalesce(on_display, false) AS on_display, coalesce(in_mailer, false) AS in_mailer,
       count(*) AS cells, count(units) AS sold_cells, coalesce(sum(sales), 0)::DOUBLE AS sales,
       coalesce(sum(units), 0)::BIGINT AS units
FROM (SELECT product_id, store_id, week_no, bool_or(display IS DISTINCT FROM '0') AS on_display,
             bool_or(mailer IS DISTINCT FROM '0') AS in_mailer
      FROM causal_data GROUP BY 1, 2, 3)
FULL JOIN (SELECT product_id, store_id, week_no, sum(sales_value) AS sales, sum(quantity) AS units
           FROM transaction_data GROUP BY 1, 2, 3) USING (product_id, store_id, week_no)
GROUP BY 1, 2, 3
