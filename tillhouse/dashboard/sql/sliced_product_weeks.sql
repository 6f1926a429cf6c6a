-- The product-weeks of real categories that have a sale under each slicer state.
-- uses: sliced_lines, fact_causal_weekly
SELECT sold.*, coalesce(on_display_any_store, false) AS on_display_any_store,
       coalesce(in_mailer_any_store, false) AS in_mailer_any_store, coalesce(display_share, 0) AS display_share
FROM (SELECT year_slicer, trend_slicer, product_id, booked_week AS week_no, department, commodity_desc,
             coalesce(sum(sales_value), 0) AS sales
      FROM sliced_lines WHERE has_real_category GROUP BY ALL) AS sold
LEFT JOIN fact_causal_weekly USING (product_id, week_no)
