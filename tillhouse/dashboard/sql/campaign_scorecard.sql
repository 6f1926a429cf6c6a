-- uses: slicer_states, dim_campaign, sliced_lines, sliced_redemptions, observed_mailings
SELECT year_slicer, trend_slicer, campaign, campaign_type, start_day, duration_days,
       coalesce(redemptions, 0) AS coupons_redeemed, exposed_sales
FROM (SELECT *, unnest((SELECT list(slicer_states) FROM slicer_states), recursive := true)
      FROM dim_campaign WHERE NOT extends_past_observation)
LEFT JOIN (SELECT year_slicer, trend_slicer, campaign, count(*) AS redemptions FROM sliced_redemptions GROUP BY ALL)
    USING (year_slicer, trend_slicer, campaign)
LEFT JOIN (SELECT year_slicer, trend_slicer, campaign, sum(sales_value)::DOUBLE AS exposed_sales
           FROM sliced_lines JOIN observed_mailings USING (household_key) GROUP BY ALL)
    USING (year_slicer, trend_slicer, campaign)
