-- Every household with every campaign and each window length, with money still exact.
WITH windows AS (SELECT *, unnest([14, 28, 56])::BIGINT AS window_days FROM campaign_desc),
pairs AS (SELECT household_key, unnest((SELECT list(windows) FROM windows), recursive := true)
          FROM (SELECT DISTINCT household_key FROM transaction_data)),
daily AS (SELECT household_key, day, sum(sales_value) AS spend FROM transaction_data GROUP BY 1, 2),
spent AS (
    SELECT pairs.*,
           coalesce(sum(spend) FILTER (day >= 1 AND day < start_day), 0) AS pre_spend,
           coalesce(sum(spend) FILTER (day >= start_day AND day <= 711), 0) AS post_spend
    FROM pairs
    LEFT JOIN daily ON daily.household_key = pairs.household_key
                   AND day BETWEEN start_day - window_days AND start_day + window_days - 1
    GROUP BY ALL)
SELECT *, post_spend - pre_spend AS spend_delta, start_day + window_days - 1 <= 711 AS is_complete,
       EXISTS (SELECT 1 FROM campaign_table AS sent
               WHERE sent.household_key = spent.household_key AND sent.campaign = spent.campaign) AS exposed
FROM spent
