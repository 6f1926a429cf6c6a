SELECT basket_id, product_id, quantity, least(quantity, levels[3]) AS capped_quantity,
       quantity > levels[3] AS is_outlier, levels[1] AS quantity_p50, levels[2] AS quantity_p95,
       levels[3] AS quantity_p99
FROM (SELECT *, (SELECT quantile_cont(quantity, [0.5, 0.95, 0.99]) FROM transaction_data) AS levels
      FROM transaction_data)
