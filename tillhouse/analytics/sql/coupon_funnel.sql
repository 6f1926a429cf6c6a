-- uses: campaign_groups
SELECT is_total, campaign_type, count(DISTINCT household_key) AS received,
       count(DISTINCT household_key) FILTER (campaign IN (SELECT campaign FROM coupon)) AS offered,
       count(DISTINCT household_key) FILTER (used) AS redeemed,
       offered / nullif(received, 0) AS offer_rate, redeemed / nullif(offered, 0) AS redeem_rate
FROM campaign_groups
LEFT JOIN campaign_table USING (campaign)
LEFT JOIN (SELECT DISTINCT household_key, campaign, true AS used
           FROM coupon_redempt JOIN coupon USING (coupon_upc, campaign)) USING (household_key, campaign)
GROUP BY 1, 2
