WITH spans AS (
    SELECT campaign, description AS campaign_type,
           unnest(['before', 'during', 'after']) AS phase,
           greatest(1, unnest([start_day - 28, start_day, end_day + 1])) AS first_day,
           least(711, unnest([start_day - 1, end_day, end_day + 28])) AS last_day
    FROM campaign_desc WHERE end_day <= 711),
mailings AS (SELECT DISTINCT campaign, household_key, true AS sent
             FROM campaign_table SEMI JOIN transaction_data USING (household_key)),
phases AS (
    SELECT s.campaign, phase, campaign_type, greatest(0, last_day - first_day + 1) AS days,
           (SELECT count(*) FROM mailings WHERE campaign = s.campaign) AS exposed_households,
           coalesce(sum(sales_value) FILTER (sent), 0)::DOUBLE AS exposed_sales,
           coalesce(sum(sales_value) FILTER (sent IS NULL), 0)::DOUBLE AS control_sales
    FROM spans AS s
    LEFT JOIN transaction_data AS t ON day BETWEEN first_day AND last_day
    LEFT JOIN mailings AS m ON m.campaign = s.campaign AND m.household_key = t.household_key
    GROUP BY 1, 2, 3, 4),
arms AS (
    SELECT *, (SELECT count(DISTINCT household_key) FROM transaction_data) - exposed_households AS control_households
    FROM phases),
daily AS (
    SELECT campaign, phase, campaign_type, days, exposed_households, control_households, exposed_sales, control_sales,
           exposed_sales / nullif(exposed_households * days, 0) AS exposed_daily,
           control_sales / nullif(control_households * days, 0) AS control_daily
    FROM arms)
SELECT d.*, if(d.phase = 'before', NULL, (d.exposed_daily - b.exposed_daily) - (d.control_daily - b.control_daily))
       AS daily_lift
FROM daily AS d JOIN daily AS b ON b.campaign = d.campaign AND b.phase = 'before'
