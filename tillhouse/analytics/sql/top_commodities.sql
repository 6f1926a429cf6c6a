-- uses: dim_product
SELECT scope,
       row_number() OVER (PARTITION BY scope ORDER BY coalesce(sum(sales_value), 0) DESC, commodity_desc) AS rank,
       commodity_desc, coalesce(sum(sales_value), 0)::DOUBLE AS total_sales
FROM transaction_data
JOIN (SELECT 'all' AS scope, * FROM dim_product
      UNION ALL
      SELECT 'merchandise', * FROM dim_product WHERE has_real_category AND commodity_desc <> 'SUNDRY LEDGER'
     ) USING (product_id)
GROUP BY scope, commodity_desc
QUALIFY rank <= 10
