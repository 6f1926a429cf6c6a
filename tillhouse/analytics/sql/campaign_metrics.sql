SELECT * REPLACE (sales_pre::DOUBLE AS sales_pre, sales_post::DOUBLE AS sales_post),
       (coalesce(sales_post, 0) - sales_pre)::DOUBLE / nullif(sales_pre, 0)::DOUBLE AS pre_post_lift
FROM (SELECT campaign, row_number() OVER (ORDER BY start_day, campaign) AS start_order, description AS campaign_type,
             start_day, end_day - start_day AS duration_days,
             (SELECT count(DISTINCT household_key) FROM campaign_table WHERE campaign = c.campaign) AS recipients,
             (SELECT count(*) FROM coupon_redempt WHERE campaign = c.campaign) AS coupons_redeemed,
             (SELECT sum(sales_value)::DOUBLE FROM transaction_data WHERE household_key IN
                 (SELECT household_key FROM campaign_table WHERE campaign = c.campaign)) AS exposed_sales,
             (SELECT sum(sales_value) FROM transaction_data
              WHERE day BETWEEN 1 AND 711 AND day BETWEEN start_day - 28 AND start_day - 1) AS sales_pre,
             (SELECT sum(sales_value) FROM transaction_data
              WHERE day BETWEEN 1 AND 711 AND day BETWEEN start_day AND start_day + 27) AS sales_post
      FROM campaign_desc AS c WHERE end_day <= 711)
