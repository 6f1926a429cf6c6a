-- The sales fact with money still exact.
SELECT household_key, basket_id, day, product_id, quantity, sales_value, store_id,
       abs(retail_disc) AS retail_disc, trans_time, week_no,
       abs(coupon_disc) AS coupon_disc, abs(coupon_match_disc) AS coupon_match_disc,
       sales_value + abs(retail_disc) + abs(coupon_disc) + abs(coupon_match_disc) AS gross_sales,
       abs(retail_disc) + abs(coupon_disc) + abs(coupon_match_disc) AS total_disc,
       floor(trans_time / 100)::BIGINT AS trans_hour
FROM transaction_data
