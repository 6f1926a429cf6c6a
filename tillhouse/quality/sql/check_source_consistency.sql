WITH items AS (
    SELECT 'week_matches_day' AS check_name, week_no = floor((day - 1) / 7) + 1 AS holds, sales_value
    FROM transaction_data
    UNION ALL
    SELECT 'basket_is_one_trip', count(DISTINCT (household_key, day, store_id)) = 1, sum(sales_value)
    FROM transaction_data GROUP BY basket_id
    UNION ALL
    SELECT 'mailing_type_matches', sent.description IS NOT DISTINCT FROM listed.description, NULL
    FROM campaign_table AS sent JOIN campaign_desc AS listed USING (campaign)
    UNION ALL
    SELECT 'coupon_in_campaign', EXISTS (FROM coupon WHERE coupon_upc = r.coupon_upc AND campaign = r.campaign), NULL
    FROM coupon_redempt AS r)
SELECT check_name, count(holds) AS checked, count(*) FILTER (NOT holds) AS failed,
       coalesce(sum(sales_value) FILTER (NOT holds), without_sales)::DOUBLE AS affected_sales, failed = 0 AS passed
FROM (VALUES ('week_matches_day', 0), ('basket_is_one_trip', 0), ('mailing_type_matches', NULL),
             ('coupon_in_campaign', NULL)) AS rules(check_name, without_sales)
LEFT JOIN items USING (check_name)
GROUP BY check_name, without_sales
