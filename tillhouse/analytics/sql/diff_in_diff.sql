-- uses: campaign_pairs
SELECT count(*) FILTER (exposed) AS exposed_pairs, count(*) FILTER (NOT exposed) AS control_pairs,
       (sum(pre_spend) FILTER (exposed))::DOUBLE / exposed_pairs AS exposed_pre,
       (sum(post_spend) FILTER (exposed))::DOUBLE / exposed_pairs AS exposed_post,
       (sum(spend_delta) FILTER (exposed))::DOUBLE / exposed_pairs AS exposed_delta,
       (sum(pre_spend) FILTER (NOT exposed))::DOUBLE / control_pairs AS control_pre,
       (sum(post_spend) FILTER (NOT exposed))::DOUBLE / control_pairs AS control_post,
       (sum(spend_delta) FILTER (NOT exposed))::DOUBLE / control_pairs AS control_delta,
       exposed_delta - control_delta AS diff_in_diff
FROM campaign_pairs WHERE window_days = 28 AND is_complete
