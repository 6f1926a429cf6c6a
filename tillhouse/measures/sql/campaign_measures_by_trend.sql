-- uses: household_spend, fact_campaign_received
WITH lines AS (
    SELECT *,
           unnest((SELECT list({'campaign': campaign, 'start_day': start_day}) FROM campaign_desc), recursive := true)
    FROM transaction_data JOIN household_spend USING (household_key)),
mailings AS (
    SELECT DISTINCT household_key, listed.campaign, true AS sent
    FROM fact_campaign_received AS sent LEFT JOIN campaign_desc AS listed ON sent.campaign = listed.campaign),
unlisted_lines AS (
    SELECT * FROM transaction_data JOIN household_spend USING (household_key)
    WHERE EXISTS (FROM mailings WHERE campaign IS NULL)),
reach AS (
    SELECT campaign, hh_trend, count(*) AS recipients
    FROM mailings LEFT JOIN household_spend USING (household_key) GROUP BY 1, 2),
totals AS (
    SELECT l.campaign, hh_trend,
           sum(sales_value) FILTER (sent) AS of_exposed, sum(sales_value) FILTER (sent IS NULL) AS of_others,
           sum(sales_value) FILTER (day BETWEEN greatest(1, start_day - 28) AND 711 AND day < start_day) AS pre,
           sum(sales_value) FILTER (day BETWEEN greatest(1, start_day) AND 711 AND day < start_day + 28) AS post
    FROM (FROM lines UNION ALL BY NAME FROM unlisted_lines) AS l
    LEFT JOIN mailings AS m ON l.household_key = m.household_key AND l.campaign IS NOT DISTINCT FROM m.campaign
    GROUP BY 1, 2)
SELECT campaign, hh_trend, coalesce(max(recipients), 0) AS households_receiving_campaign,
       max(of_exposed)::DOUBLE AS exposed_sales, max(of_others)::DOUBLE AS unexposed_sales,
       max(pre)::DOUBLE AS sales_pre, max(post)::DOUBLE AS sales_post,
       (coalesce(max(post), 0) - max(pre))::DOUBLE / nullif(sales_pre, 0) AS pre_post_lift
FROM (FROM totals UNION ALL BY NAME FROM reach) GROUP BY 1, 2
