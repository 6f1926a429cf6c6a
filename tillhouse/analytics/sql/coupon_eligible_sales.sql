-- uses: fact_campaign_received
SELECT campaign,
       (SELECT count(DISTINCT coupon_upc) FROM coupon WHERE campaign = c.campaign) AS coupons,
       (SELECT count(DISTINCT product_id) FROM coupon WHERE campaign = c.campaign) AS eligible_products,
       coalesce(lines, 0) AS eligible_lines, coalesce(sales, 0)::DOUBLE AS eligible_sales,
       coalesce(of_recipients, 0)::DOUBLE AS recipient_sales
FROM campaign_desc AS c
LEFT JOIN (SELECT campaign, count(*) AS lines, sum(sales_value) AS sales,
                  sum(sales_value) FILTER (sent) AS of_recipients
           FROM transaction_data
           JOIN (SELECT DISTINCT product_id, campaign FROM coupon) USING (product_id)
           JOIN campaign_desc USING (campaign)
           LEFT JOIN (SELECT *, true AS sent FROM fact_campaign_received) USING (household_key, campaign)
           WHERE day BETWEEN start_day AND end_day GROUP BY 1) USING (campaign)
