-- uses: trend_cohort_profile, household_spend
SELECT week_no, hh_trend, coalesce(active, 0) AS active_households,
       coalesce(active, 0) / nullif(households, 0) AS active_share
FROM (SELECT hh_trend, households, unnest(range(1, 103)) AS week_no FROM trend_cohort_profile)
LEFT JOIN (SELECT (day + 6) // 7 AS week_no, hh_trend, count(DISTINCT household_key) AS active
           FROM transaction_data JOIN household_spend USING (household_key)
           WHERE day BETWEEN 1 AND 711 GROUP BY 1, 2) USING (week_no, hh_trend)
