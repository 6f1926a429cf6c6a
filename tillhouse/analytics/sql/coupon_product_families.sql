WITH RECURSIVE links AS (
    SELECT DISTINCT a.coupon_upc AS one, b.coupon_upc AS other FROM coupon AS a JOIN coupon AS b USING (product_id)),
reached(coupon_upc, origin) AS (
    SELECT DISTINCT coupon_upc, coupon_upc FROM coupon
    UNION
    SELECT other, origin FROM reached JOIN links ON one = coupon_upc WHERE origin < other),
members AS (SELECT coupon_upc, min(origin) AS family_id FROM reached GROUP BY 1),
families AS (
    SELECT family_id, count(DISTINCT product_id) AS family_products, coalesce(sum(sales_value), 0) AS sales
    FROM (SELECT DISTINCT family_id, product_id FROM members JOIN coupon USING (coupon_upc))
    LEFT JOIN transaction_data USING (product_id) GROUP BY 1)
SELECT coupon_upc, family_id, count(*) OVER (PARTITION BY family_id) AS family_coupons, family_products,
       sales::DOUBLE AS family_sales
FROM members JOIN families USING (family_id)
