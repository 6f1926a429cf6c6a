-- The distinct mailings of campaigns that end within the observation period.
SELECT DISTINCT household_key, campaign, campaign_desc.description AS campaign_type
FROM campaign_table JOIN campaign_desc USING (campaign) WHERE end_day <= 711
