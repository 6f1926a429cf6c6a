-- uses: campaign_pairs
SELECT window_days, group_kind, group_name, count(DISTINCT campaign) AS campaigns,
       count(*) FILTER (exposed) AS exposed_pairs, count(*) FILTER (NOT exposed) AS control_pairs,
       (sum(spend_delta) FILTER (exposed))::DOUBLE / exposed_pairs AS exposed_delta,
       (sum(spend_delta) FILTER (NOT exposed))::DOUBLE / control_pairs AS control_delta,
       exposed_delta - control_delta AS diff_in_diff,
       (sum(spend_delta) FILTER (exposed))::DOUBLE / nullif(sum(pre_spend) FILTER (exposed), 0)::DOUBLE AS exposed_lift,
       (sum(spend_delta) FILTER (NOT exposed))::DOUBLE
           / nullif(sum(pre_spend) FILTER (NOT exposed), 0)::DOUBLE AS control_lift
FROM (SELECT *, unnest(['campaign', 'type']) AS group_kind,
             unnest([campaign::VARCHAR, coalesce(description, '(unknown)')]) AS group_name
      FROM campaign_pairs WHERE is_complete)
GROUP BY 1, 2, 3
