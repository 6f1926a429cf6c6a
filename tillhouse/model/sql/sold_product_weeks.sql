-- Weekly sales per product beside the promotion state, with money still exact.
-- uses: fact_causal_weekly
SELECT product_id, week_no, sales, units, baskets,
       coalesce(on_display_any_store, false) AS on_display_any_store,
       coalesce(in_mailer_any_store, false) AS in_mailer_any_store,
       coalesce(stores_on_display, 0) AS stores_on_display, coalesce(stores_in_mailer, 0) AS stores_in_mailer,
       coalesce(total_stores, 0) AS total_stores,
       coalesce(display_share, 0) AS display_share, coalesce(mailer_share, 0) AS mailer_share
FROM (SELECT product_id, week_no, coalesce(sum(sales_value), 0) AS sales, sum(quantity)::BIGINT AS units,
             count(DISTINCT basket_id) AS baskets
      FROM transaction_data GROUP BY 1, 2)
LEFT JOIN fact_causal_weekly USING (product_id, week_no)
