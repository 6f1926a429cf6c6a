-- uses: promoted_product_weeks
SELECT promo_kind, commodity_desc, share, count(*) AS product_weeks, sum(sales)::DOUBLE AS total_sales,
       total_sales / product_weeks AS mean_sales
FROM promoted_product_weeks GROUP BY 1, 2, 3
