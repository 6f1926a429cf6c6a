-- The verdict on each delivered line and its values, with money still exact.
-- uses: delivered_fields
WITH cells AS (
    SELECT file_id, line.delivered_at, line.line_no, len(line.fields) = len(header.fields) AS is_full,
           lower(unnest(header.fields)) AS name, unnest(line.fields) AS text
    FROM delivered_fields AS line JOIN delivered_fields AS header USING (file_id)
    WHERE header.line_no = 1 AND line.line_no > 1 AND line.line <> ''),
checked AS (
    SELECT *, CASE WHEN name IN ('household_key', 'basket_id', 'day', 'product_id', 'quantity', 'store_id',
                                 'trans_time', 'week_no') THEN regexp_full_match(text, '-?[0-9]{1,18}')
                   WHEN name IN ('sales_value', 'retail_disc', 'coupon_disc', 'coupon_match_disc')
                   THEN text = '' OR regexp_full_match(text, '-?[0-9]{1,16}(\.[0-9]{1,2})?') END AS fits
    FROM cells),
judged AS (
    SELECT file_id, delivered_at, line_no,
           bool_and(is_full) AND count(fits) = 12 AND count(DISTINCT name) FILTER (fits) = 12 AS is_valid,
           CASE WHEN is_valid THEN map_from_entries(list((name, text)) FILTER (fits)) END AS value
    FROM checked GROUP BY 1, 2, 3)
SELECT file_id, delivered_at, line_no, is_valid,
       value['household_key']::BIGINT AS household_key, value['basket_id']::BIGINT AS basket_id,
       value['day']::BIGINT AS day, value['product_id']::BIGINT AS product_id, value['quantity']::BIGINT AS quantity,
       nullif(value['sales_value'], '')::DECIMAL(20, 2) AS sales_value, value['store_id']::BIGINT AS store_id,
       nullif(value['retail_disc'], '')::DECIMAL(20, 2) AS retail_disc,
       value['trans_time']::BIGINT AS trans_time, value['week_no']::BIGINT AS week_no,
       nullif(value['coupon_disc'], '')::DECIMAL(20, 2) AS coupon_disc,
       nullif(value['coupon_match_disc'], '')::DECIMAL(20, 2) AS coupon_match_disc
FROM judged
