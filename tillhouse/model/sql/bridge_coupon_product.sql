SELECT DISTINCT coupon_upc, product_id, campaign FROM coupon
