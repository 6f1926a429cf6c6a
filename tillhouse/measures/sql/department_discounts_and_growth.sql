-- Sales of unlisted products form a row whose department is null.
-- uses: sales_lines, dim_product
WITH totals AS (
    SELECT department, household_key, sum(sales_value) AS net, sum(retail_disc) AS retail, sum(coupon_disc) AS coupons,
           sum(coupon_match_disc) AS matched, coalesce(sum(sales_value) FILTER (day BETWEEN 1 AND 365), 0) AS y1,
           coalesce(sum(sales_value) FILTER (day BETWEEN 366 AND 711), 0) AS y2,
           CASE WHEN y1 = 0 THEN 'New (no Y1)'
                WHEN y2 = 0 THEN 'Lost (no Y2)'
                WHEN 20 * (y2 - y1) * sign(y1) > abs(y1) THEN 'Growing'
                WHEN 20 * (y2 - y1) * sign(y1) < -abs(y1) THEN 'Declining'
                ELSE 'Flat' END AS trend
    FROM sales_lines LEFT JOIN dim_product USING (product_id) GROUP BY department, ROLLUP (household_key)),
cohorts AS (
    SELECT department, trend, sum(y2 - y1)::DOUBLE / nullif(sum(y1), 0)::DOUBLE AS growth
    FROM totals WHERE household_key IS NOT NULL GROUP BY 1, 2)
SELECT department, retail::DOUBLE AS retail_discount, coupons::DOUBLE AS coupon_discount,
       matched::DOUBLE AS match_discount, list_sum([net, retail, coupons, matched])::DOUBLE AS gross_from_totals,
       trend AS dynamic_trend,
       (SELECT growth FROM cohorts WHERE trend = 'Growing' AND department IS NOT DISTINCT FROM totals.department)
           AS growth_among_growing,
       (SELECT growth FROM cohorts WHERE trend = 'Declining' AND department IS NOT DISTINCT FROM totals.department)
           AS growth_among_declining
FROM totals WHERE household_key IS NULL
