-- uses: trend_labels, household_spend
SELECT hh_trend, count(household_key) AS households,
       households / greatest(1, (SELECT count(*) FROM household_spend)) AS share,
       sum(spend_y1)::DOUBLE / households AS avg_spend_y1, sum(spend_y2)::DOUBLE / households AS avg_spend_y2
FROM trend_labels LEFT JOIN household_spend USING (hh_trend) GROUP BY 1
