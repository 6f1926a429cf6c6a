-- The core measures by department and year, for real categories and observed campaigns.
-- uses: sales_lines, dim_product, dim_date, dim_household, fact_causal_weekly, observed_mailings
WITH sales AS (
    SELECT department, year_idx, sum(sales_value) AS net, sum(gross_sales) AS gross, sum(quantity) AS units,
           count(DISTINCT basket_id) AS baskets, count(DISTINCT household_key) AS households,
           sum(total_disc) AS discount, sum(sales_value) FILTER (exposed) AS of_exposed,
           sum(sales_value) FILTER (NOT exposed) AS of_others
    FROM (SELECT *, household_key IN (SELECT household_key FROM observed_mailings) AS exposed FROM sales_lines)
    JOIN dim_product USING (product_id) JOIN dim_date ON day = day_idx WHERE has_real_category GROUP BY 1, 2),
promotions AS (
    SELECT department, year_idx, count(*) FILTER (on_display_any_store) AS displayed,
           count(*) FILTER (in_mailer_any_store) AS mailed
    FROM fact_causal_weekly JOIN dim_product USING (product_id)
    JOIN (SELECT DISTINCT week_no, year_idx FROM dim_date) USING (week_no) WHERE has_real_category GROUP BY 1, 2),
years AS (
    SELECT department, sum(net) FILTER (year_idx = 1) AS y1, sum(net) FILTER (year_idx = 2) AS y2
    FROM sales GROUP BY 1),
redemptions AS (
    SELECT year_idx, count(*) AS redeemed, count(DISTINCT household_key) AS redeeming
    FROM coupon_redempt JOIN campaign_desc USING (campaign) JOIN dim_date ON day = day_idx
    WHERE end_day <= 711 GROUP BY 1),
counts AS (
    SELECT count(*) FILTER (hh_trend = 'Growing') AS growing, count(*) FILTER (hh_trend = 'Declining') AS declining,
           count(*) FILTER (hh_trend = 'Flat') AS flat, nullif(count(*) FILTER (received_any_campaign), 0) AS reached,
           nullif(count(*) FILTER (NOT received_any_campaign), 0) AS unreached
    FROM dim_household)
SELECT department, year_idx, net::DOUBLE AS total_sales, gross::DOUBLE AS gross_sales, units::BIGINT AS total_units,
       coalesce(baskets, 0) AS total_baskets, coalesce(households, 0) AS active_households,
       total_sales / baskets AS avg_basket_value, total_sales / households AS spend_per_household,
       discount::DOUBLE AS total_discount, (gross - net)::DOUBLE / nullif(gross_sales, 0) AS discount_rate,
       y1::DOUBLE AS sales_y1, y2::DOUBLE AS sales_y2,
       (coalesce(y2, 0) - y1)::DOUBLE / nullif(sales_y1, 0) AS yoy_growth,
       hh.growing AS hh_growing, hh.declining AS hh_declining, hh.flat AS hh_flat,
       of_exposed::DOUBLE AS exposed_sales, of_others::DOUBLE AS unexposed_sales,
       coalesce(exposed_sales / hh.reached, 0) / nullif(unexposed_sales / hh.unreached, 0) - 1 AS marketing_lift,
       coalesce(redeemed, 0) AS coupons_redeemed, coalesce(redeeming, 0) AS households_redeeming,
       households_redeeming / hh.reached AS redemption_rate,
       coalesce(displayed, 0) AS weeks_on_display, coalesce(mailed, 0) AS weeks_in_mailer
FROM (SELECT *, (SELECT counts FROM counts) AS hh FROM sales FULL JOIN promotions USING (department, year_idx))
LEFT JOIN years USING (department) LEFT JOIN redemptions USING (year_idx)
