SELECT coupon_upc, coalesce(issued.campaign, redeemed.campaign) AS campaign,
       coalesce(products, 0) AS eligible_product_count, coalesce(redemptions, 0) AS redemption_count,
       redemptions IS NOT NULL AS was_redeemed
FROM (SELECT coupon_upc, min(campaign) AS campaign, count(DISTINCT product_id) AS products
      FROM coupon GROUP BY 1) AS issued
FULL JOIN (SELECT coupon_upc, min(campaign) AS campaign, count(*) AS redemptions
           FROM coupon_redempt GROUP BY 1) AS redeemed USING (coupon_upc)
