SELECT household_key, day, coupon_upc, campaign FROM coupon_redempt
