SELECT r.*,
       EXISTS (SELECT 1 FROM campaign_table
               WHERE household_key = r.household_key AND campaign = r.campaign) AS was_sent,
       EXISTS (SELECT 1 FROM campaign_desc
               WHERE campaign = r.campaign AND r.day BETWEEN start_day AND end_day) AS in_campaign_window,
       coalesce(lines, 0) AS matched_lines, coalesce(discount, 0)::DOUBLE AS matched_discount
FROM (SELECT household_key, day, coupon_upc, campaign, count(*) AS copies FROM coupon_redempt GROUP BY ALL) AS r
LEFT JOIN (SELECT household_key, day, coupon_upc, count(*) AS lines, sum(abs(coupon_disc)) AS discount
           FROM transaction_data JOIN (SELECT DISTINCT coupon_upc, product_id FROM coupon) USING (product_id)
           WHERE coupon_disc <> 0 GROUP BY ALL) USING (household_key, day, coupon_upc)
