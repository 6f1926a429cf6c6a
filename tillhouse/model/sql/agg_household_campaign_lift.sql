-- uses: campaign_pairs
SELECT household_key, campaign, description AS campaign_type, exposed,
       pre_spend::DOUBLE AS pre_spend, post_spend::DOUBLE AS post_spend, spend_delta::DOUBLE AS spend_delta,
       is_complete AS has_complete_post_window, end_day > 711 AS extends_past_observation
FROM campaign_pairs
WHERE window_days = 28
