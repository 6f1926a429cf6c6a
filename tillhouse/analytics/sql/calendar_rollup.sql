-- uses: dim_date
SELECT (5 - bit_count(grouping(d.year_idx, d.quarter_idx, d.month_idx, d.week_no, d.day_idx)))::BIGINT AS level,
       coalesce(d.year_idx, 0) AS year_idx, coalesce(d.quarter_idx, 0) AS quarter_idx,
       coalesce(d.month_idx, 0) AS month_idx, coalesce(d.week_no, 0) AS week_no, coalesce(d.day_idx, 0) AS day_idx,
       sum(sales_value)::DOUBLE AS total_sales, sum(quantity)::BIGINT AS total_units,
       count(DISTINCT basket_id) AS total_baskets, count(DISTINCT household_key) AS active_households
FROM transaction_data JOIN dim_date AS d ON day = d.day_idx
GROUP BY ROLLUP (d.year_idx, d.quarter_idx, d.month_idx, d.week_no, d.day_idx)
HAVING count(*) > 0
