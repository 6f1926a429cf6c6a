SELECT DISTINCT household_key, day,
       coalesce(sum(sales_value) OVER (PARTITION BY household_key, day), 0)::DOUBLE AS day_spend,
       coalesce(sum(sales_value) OVER (PARTITION BY household_key ORDER BY day), 0)::DOUBLE AS running_spend
FROM transaction_data
