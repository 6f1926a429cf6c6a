SELECT DISTINCT household_key, campaign FROM campaign_table
