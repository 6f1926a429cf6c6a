-- uses: sales_lines, household_spend
SELECT sum(sales_value)::DOUBLE AS total_sales, sum(gross_sales)::DOUBLE AS gross_sales,
       (coalesce(sum(sales_value), 0) + coalesce(sum(retail_disc), 0) + coalesce(sum(coupon_disc), 0)
           + coalesce(sum(coupon_match_disc), 0))::DOUBLE AS gross_from_totals,
       sum(total_disc)::DOUBLE AS total_discount, sum(retail_disc)::DOUBLE AS retail_discount,
       sum(coupon_disc)::DOUBLE AS coupon_discount, sum(coupon_match_disc)::DOUBLE AS match_discount,
       (sum(gross_sales) - sum(sales_value))::DOUBLE / nullif(sum(gross_sales), 0)::DOUBLE AS discount_rate,
       sum(quantity)::BIGINT AS total_units, count(DISTINCT basket_id) AS total_baskets,
       count(DISTINCT household_key) AS active_households,
       total_sales / total_baskets AS avg_basket_value, total_sales / active_households AS spend_per_household,
       (SELECT count(*) FROM household_spend WHERE hh_trend = 'Growing') AS hh_growing,
       (SELECT count(*) FROM household_spend WHERE hh_trend = 'Declining') AS hh_declining
FROM sales_lines
