-- uses: household_spend
SELECT household_key,
       coalesce(age_desc, '(not surveyed)') AS age_desc,
       coalesce(marital_status_code, '(not surveyed)') AS marital_status_code,
       coalesce(income_desc, '(not surveyed)') AS income_desc,
       coalesce(homeowner_desc, '(not surveyed)') AS homeowner_desc,
       coalesce(hh_comp_desc, '(not surveyed)') AS hh_comp_desc,
       coalesce(household_size_desc, '(not surveyed)') AS household_size_desc,
       coalesce(kid_category_desc, '(not surveyed)') AS kid_category_desc,
       hh_demographic.age_desc IS NOT NULL AS has_demographics,
       mailings IS NOT NULL AS received_any_campaign, coalesce(mailings, 0) AS campaign_count,
       redemptions IS NOT NULL AS redeemed_any_coupon, coalesce(redemptions, 0) AS redemption_count,
       spend_y1::DOUBLE AS spend_y1, spend_y2::DOUBLE AS spend_y2, spend_total::DOUBLE AS spend_total,
       spend_delta::DOUBLE AS spend_delta, spend_delta_pct, hh_trend, basket_count,
       spend_total::DOUBLE / basket_count AS avg_basket_value,
       first_day, last_day, last_day - first_day + 1 AS active_days
FROM household_spend
LEFT JOIN hh_demographic USING (household_key)
LEFT JOIN (SELECT household_key, count(*) AS mailings FROM campaign_table GROUP BY 1) USING (household_key)
LEFT JOIN (SELECT household_key, count(*) AS redemptions FROM coupon_redempt GROUP BY 1) USING (household_key)
