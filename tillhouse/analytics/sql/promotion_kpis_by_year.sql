-- uses: dim_product, fact_causal_weekly
WITH real_products AS (SELECT product_id FROM dim_product WHERE has_real_category),
weeks AS (SELECT * FROM fact_causal_weekly JOIN real_products USING (product_id)),
lines AS (SELECT * FROM transaction_data JOIN real_products USING (product_id))
SELECT year_slicer,
       (SELECT count(*) FROM weeks WHERE on_display_any_store
           AND (year_slicer = 'All' OR week_no BETWEEN from_week AND to_week)) AS weeks_on_display,
       (SELECT count(*) FROM weeks WHERE in_mailer_any_store
           AND (year_slicer = 'All' OR week_no BETWEEN from_week AND to_week)) AS weeks_in_mailer,
       (SELECT sum(sales_value)::DOUBLE FROM lines
        WHERE year_slicer = 'All' OR day BETWEEN from_day AND to_day) AS total_sales
FROM (VALUES ('All', 0, 0, 0, 0), ('Y1', 1, 53, 1, 365), ('Y2', 53, 102, 366, 711))
    AS years(year_slicer, from_week, to_week, from_day, to_day)
