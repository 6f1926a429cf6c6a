WITH keys(table_name, copies, versions) AS (
    SELECT 'transaction_data', count(*), count(DISTINCT t) FROM transaction_data AS t GROUP BY basket_id, product_id
    UNION ALL
    SELECT 'causal_data', count(*), count(DISTINCT t) FROM causal_data AS t GROUP BY product_id, store_id, week_no
    UNION ALL
    SELECT 'campaign_table', count(*), count(DISTINCT t) FROM campaign_table AS t GROUP BY household_key, campaign
    UNION ALL SELECT 'coupon', count(*), count(DISTINCT t) FROM coupon AS t GROUP BY coupon_upc, product_id, campaign
    UNION ALL SELECT 'product', count(*), count(DISTINCT t) FROM product AS t GROUP BY product_id
    UNION ALL SELECT 'hh_demographic', count(*), count(DISTINCT t) FROM hh_demographic AS t GROUP BY household_key
    UNION ALL SELECT 'campaign_desc', count(*), count(DISTINCT t) FROM campaign_desc AS t GROUP BY campaign)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (versions > 1) AS conflicting_keys,
       repeated_keys = 0 AS passed
FROM (SELECT unnest(['transaction_data', 'causal_data', 'campaign_table', 'coupon', 'product', 'hh_demographic',
                     'campaign_desc']) AS table_name)
LEFT JOIN keys USING (table_name) GROUP BY 1
