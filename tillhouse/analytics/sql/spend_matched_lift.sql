-- uses: campaign_pairs
WITH banded AS (
    SELECT *, (SELECT if(sum(sales_value) >= 1, floor(log2(greatest(1, sum(sales_value)))), -1)
               FROM transaction_data AS line
               WHERE line.household_key = pair.household_key AND day BETWEEN 1 AND start_day - 29) AS band
    FROM campaign_pairs AS pair WHERE window_days = 28),
bands AS (
    SELECT campaign, count(*) FILTER (exposed) AS recipients, count(*) FILTER (NOT exposed) AS controls,
           avg(spend_delta) FILTER (exposed) - avg(spend_delta) FILTER (NOT exposed) AS gap
    FROM banded GROUP BY campaign, coalesce(band, -1))
SELECT campaign, coalesce(sum(recipients), 0)::BIGINT AS exposed_households,
       coalesce(sum(recipients) FILTER (gap IS NOT NULL), 0)::BIGINT AS matched_exposed,
       coalesce(sum(controls) FILTER (gap IS NOT NULL), 0)::BIGINT AS matched_controls,
       sum(gap * recipients) / matched_exposed AS matched_lift
FROM campaign_desc LEFT JOIN bands USING (campaign) WHERE start_day <= 684 GROUP BY 1
