-- Each redemption of an observed campaign under every slicer state that shows it.
-- uses: slicer_states, household_spend, dim_date
SELECT year_slicer, trend_slicer, household_key, campaign
FROM coupon_redempt JOIN campaign_desc USING (campaign)
LEFT JOIN household_spend USING (household_key) LEFT JOIN dim_date ON day = day_idx
JOIN slicer_states ON year_slicer IN ('All', year_label) AND trend_slicer IN ('All', hh_trend)
WHERE end_day <= 711
