-- uses: dim_date, dim_store, dim_coupon, household_spend
-- uses: fact_causal_weekly, fact_campaign_received, bridge_coupon_product
WITH links(child_table, child_column) AS (
    SELECT 'fact_transactions', unnest(['household_key', 'product_id', 'store_id', 'day'])
    UNION ALL SELECT 'fact_causal_weekly', unnest(['product_id', 'week_no'])
    UNION ALL SELECT 'fact_coupon_redemption', unnest(['household_key', 'coupon_upc', 'campaign', 'day'])
    UNION ALL SELECT 'fact_campaign_received', unnest(['household_key', 'campaign'])
    UNION ALL SELECT 'bridge_coupon_product', unnest(['coupon_upc', 'product_id'])),
children AS (
    SELECT child_table, child_column, value
    FROM (SELECT 'fact_transactions' AS child_table, household_key, product_id, store_id, day FROM transaction_data
          UNION ALL BY NAME SELECT 'fact_causal_weekly' AS child_table, product_id, week_no FROM fact_causal_weekly
          UNION ALL BY NAME SELECT 'fact_coupon_redemption' AS child_table, * FROM coupon_redempt
          UNION ALL BY NAME SELECT 'fact_campaign_received' AS child_table, * FROM fact_campaign_received
          UNION ALL BY NAME SELECT 'bridge_coupon_product' AS child_table, * FROM bridge_coupon_product)
    UNPIVOT (value FOR child_column IN (household_key, product_id, store_id, day, week_no, coupon_upc, campaign))),
parents AS (
    SELECT child_column, value, count(*) AS copies
    FROM (SELECT 'household_key' AS child_column, household_key AS value FROM household_spend
          UNION ALL SELECT 'product_id', product_id FROM product
          UNION ALL SELECT 'store_id', store_id FROM dim_store
          UNION ALL SELECT 'coupon_upc', coupon_upc FROM dim_coupon
          UNION ALL SELECT 'campaign', campaign FROM campaign_desc
          UNION ALL SELECT 'day', day_idx FROM dim_date
          UNION ALL SELECT 'week_no', week_no FROM dim_date)
    GROUP BY 1, 2)
SELECT child_table, child_column,
       'dim_' || if(child_column IN ('day', 'week_no'), 'date', split_part(child_column, '_', 1)) AS parent_table,
       count(value) AS child_rows, count(value) FILTER (copies IS NULL) AS orphan_rows,
       count(DISTINCT value) FILTER (copies IS NULL) AS orphan_keys,
       coalesce(max(repeated), 0) AS repeated_parent_keys, orphan_rows + repeated_parent_keys = 0 AS passed
FROM links
LEFT JOIN children USING (child_table, child_column)
LEFT JOIN parents USING (child_column, value)
LEFT JOIN (SELECT child_column, count(*) AS repeated FROM parents WHERE copies > 1 GROUP BY 1) USING (child_column)
GROUP BY 1, 2
