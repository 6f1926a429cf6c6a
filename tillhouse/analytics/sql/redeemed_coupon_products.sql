-- uses: dim_product
SELECT * FROM dim_product WHERE product_id IN (SELECT product_id FROM coupon JOIN coupon_redempt USING (coupon_upc))
