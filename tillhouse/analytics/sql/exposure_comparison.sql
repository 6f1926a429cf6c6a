-- uses: household_spend, dim_household
WITH members AS (
    SELECT household_key, if(received_any_campaign, 'exposed', 'unexposed') AS cohort FROM dim_household
    UNION ALL
    SELECT household_key, if(redeemed_any_coupon, 'redeemed', 'not_redeemed') FROM dim_household
    WHERE received_any_campaign),
means AS (
    SELECT cohort, rival, count(household_key) AS households, sum(spend_y1)::DOUBLE / households AS avg_spend_y1,
           sum(spend_y2)::DOUBLE / households AS avg_spend_y2, sum(spend_total)::DOUBLE / households AS avg_spend_total,
           sum(basket_count) / households AS avg_baskets
    FROM (VALUES ('exposed', 'unexposed'), ('unexposed', NULL), ('redeemed', 'not_redeemed'), ('not_redeemed', NULL))
        AS cohorts(cohort, rival)
    LEFT JOIN members USING (cohort) LEFT JOIN household_spend USING (household_key) GROUP BY 1, 2)
SELECT means.* EXCLUDE (rival), means.avg_spend_total / nullif(other.avg_spend_total, 0) AS spend_ratio
FROM means LEFT JOIN means AS other ON other.cohort = means.rival
