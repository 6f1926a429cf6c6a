-- uses: campaign_groups
SELECT portfolio.*, coalesce(recipients, 0) AS recipients, exposed_sales,
       exposed_sales / recipients AS sales_per_recipient
FROM (SELECT is_total, campaign_type, count(*) AS campaigns, min(end_day - start_day) AS min_duration,
             max(end_day - start_day) AS max_duration, min(start_day) AS first_start, max(end_day) AS last_end,
             count(*) FILTER (end_day > 711) AS overrunning
      FROM campaign_groups GROUP BY 1, 2) AS portfolio
LEFT JOIN (SELECT is_total, campaign_type, count(DISTINCT household_key) AS recipients,
                  sum(sales_value)::DOUBLE AS exposed_sales
           FROM (SELECT DISTINCT is_total, campaign_type, household_key
                 FROM campaign_groups JOIN campaign_table USING (campaign) WHERE end_day <= 711)
           LEFT JOIN transaction_data USING (household_key) GROUP BY 1, 2) USING (is_total, campaign_type)
