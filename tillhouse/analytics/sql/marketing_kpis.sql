-- uses: dim_household
WITH scopes AS (
    SELECT 'observed' AS scope, campaign FROM campaign_desc WHERE end_day <= 711
    UNION SELECT 'all', campaign FROM campaign_table
    UNION SELECT 'all', campaign FROM coupon_redempt),
sent AS (SELECT * FROM campaign_table JOIN scopes USING (campaign)),
redeemed AS (SELECT * FROM coupon_redempt JOIN scopes USING (campaign)),
figures AS (
    SELECT campaign_scope, (SELECT count(*) FROM dim_household) AS households,
           (SELECT count(*) FROM dim_household WHERE received_any_campaign) AS reached_households,
           (SELECT count(*) FROM dim_household WHERE redeemed_any_coupon) AS redeemer_households,
           (SELECT sum(sales_value)::DOUBLE FROM transaction_data
            WHERE household_key IN (SELECT household_key FROM sent WHERE scope = campaign_scope)) AS exposed_sales,
           (SELECT sum(sales_value)::DOUBLE FROM transaction_data
            WHERE household_key NOT IN (SELECT household_key FROM sent WHERE scope = campaign_scope))
               AS unexposed_sales,
           (SELECT count(*) FROM redeemed WHERE scope = campaign_scope) AS coupons_redeemed,
           (SELECT count(DISTINCT household_key) FROM redeemed WHERE scope = campaign_scope) AS households_redeeming
    FROM (VALUES ('all'), ('observed')) AS choices(campaign_scope))
SELECT campaign_scope, households, reached_households, redeemer_households, exposed_sales, unexposed_sales,
       (exposed_mean - other_mean) / nullif(other_mean, 0) AS marketing_lift, coupons_redeemed, households_redeeming,
       households_redeeming / nullif(reached_households, 0) AS redemption_rate
FROM (SELECT *, coalesce(exposed_sales / nullif(reached_households, 0), 0) AS exposed_mean,
             unexposed_sales / nullif(households - reached_households, 0) AS other_mean
      FROM figures)
