SELECT store_id FROM transaction_data
UNION
SELECT store_id FROM causal_data
