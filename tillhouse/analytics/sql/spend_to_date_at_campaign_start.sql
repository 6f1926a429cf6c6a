-- uses: fact_campaign_received
SELECT sent.household_key, campaign, start_day - 1 AS as_of_day, max(day) AS last_purchase_day,
       coalesce(sum(sales_value), 0)::DOUBLE AS spend_to_date
FROM fact_campaign_received AS sent JOIN campaign_desc USING (campaign)
LEFT JOIN transaction_data AS line ON line.household_key = sent.household_key AND day < start_day
GROUP BY 1, 2, 3
