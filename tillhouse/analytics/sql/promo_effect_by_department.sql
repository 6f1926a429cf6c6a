-- uses: promoted_product_weeks
SELECT promo_kind, grouping(w.department) = 1 AS is_total, coalesce(w.department, '(all)') AS department,
       count(*) FILTER (promoted) AS promoted_weeks, count(*) FILTER (NOT promoted) AS other_weeks,
       sum(if(promoted, sales, 0))::DOUBLE AS promoted_sales, sum(if(promoted, 0, sales))::DOUBLE AS other_sales,
       promoted_sales / nullif(promoted_weeks, 0) AS promoted_mean, other_sales / nullif(other_weeks, 0) AS other_mean,
       promoted_mean / nullif(other_mean, 0) AS lift_ratio
FROM promoted_product_weeks AS w
GROUP BY promo_kind, ROLLUP (w.department)
