-- The sold product-weeks of real categories, once per kind of promotion.
-- uses: sold_product_weeks, dim_product
SELECT department, commodity_desc, sales, unnest(['display', 'mailer']) AS promo_kind,
       unnest([on_display_any_store, in_mailer_any_store]) AS promoted, unnest([display_share, mailer_share]) AS share
FROM sold_product_weeks JOIN dim_product USING (product_id)
WHERE has_real_category
