-- Dividing whole cents gives equal fractions the same double.
-- uses: household_category_trends
WITH cohorts AS (
    SELECT category AS commodity_desc, trend, count(*) AS households, sum(y1) AS before, sum(y2) AS after,
           (100 * (after - before))::BIGINT / nullif((100 * before)::BIGINT, 0) AS growth,
           sum(sum(y1 + y2)) OVER (PARTITION BY category) AS in_all
    FROM household_category_trends WHERE kind = 'commodity' GROUP BY category, trend),
entries AS (
    SELECT 'fastest_growth' AS ranking, -growth AS place, * FROM cohorts WHERE trend = 'Growing'
    UNION ALL SELECT 'fastest_decline', growth, * FROM cohorts WHERE trend = 'Declining'
    UNION ALL SELECT 'largest_loss', after - before, * FROM cohorts WHERE trend = 'Declining')
SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY place, commodity_desc) AS rank, commodity_desc,
       households, before::DOUBLE AS sales_y1, after::DOUBLE AS sales_y2, (after - before)::DOUBLE AS sales_delta,
       growth, in_all::DOUBLE AS commodity_sales
FROM entries WHERE place IS NOT NULL
QUALIFY rank <= 20
