-- uses: delivered_lines
WITH winners AS (
    SELECT * FROM delivered_lines WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY basket_id, product_id
                               ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1),
merged AS (
    SELECT * FROM transaction_data ANTI JOIN winners USING (basket_id, product_id)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS kind FROM winners ANTI JOIN transaction_data USING (basket_id, product_id)
    UNION ALL BY NAME
    SELECT *, 'replacing' AS kind FROM winners SEMI JOIN transaction_data USING (basket_id, product_id))
SELECT day, count(*) AS line_count, count(*) FILTER (kind = 'inserted') AS inserted_lines,
       count(*) FILTER (kind = 'replacing') AS replacing_lines, sum(quantity)::BIGINT AS units,
       coalesce(sum(sales_value), 0)::DOUBLE AS sales,
       coalesce(sum(sales_value + abs(retail_disc) + abs(coupon_disc) + abs(coupon_match_disc)), 0)::DOUBLE
           AS gross_sales
FROM merged GROUP BY 1
