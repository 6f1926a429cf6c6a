-- uses: dim_date
SELECT dim_date.*, coalesce(sum(sales_value), 0)::DOUBLE AS total_sales, count(DISTINCT basket_id) AS total_baskets
FROM dim_date LEFT JOIN transaction_data ON day = day_idx
GROUP BY ALL
