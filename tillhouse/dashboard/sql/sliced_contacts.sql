-- Per slicer state: all households, those ever sent a campaign and those that ever redeemed a coupon.
-- uses: slicer_states, sliced_households
SELECT year_slicer, trend_slicer, count(household_key) AS everyone, count(*) FILTER (received_any_campaign) AS reached,
       count(*) FILTER (redeemed_any_coupon) AS redeemers
FROM slicer_states LEFT JOIN sliced_households USING (year_slicer, trend_slicer) GROUP BY ALL
