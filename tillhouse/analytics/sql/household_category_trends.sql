-- Each household's trend within each department and each real commodity, with money still exact.
-- uses: dim_product
SELECT *, CASE WHEN y1 = 0 THEN 'New (no Y1)'
               WHEN y2 = 0 THEN 'Lost (no Y2)'
               WHEN 20 * (y2 - y1) * sign(y1) > abs(y1) THEN 'Growing'
               WHEN 20 * (y2 - y1) * sign(y1) < -abs(y1) THEN 'Declining'
               ELSE 'Flat' END AS trend
FROM (SELECT household_key, kind, category,
             coalesce(sum(sales_value) FILTER (day <= 365), 0) AS y1,
             coalesce(sum(sales_value) FILTER (day > 365), 0) AS y2
      FROM transaction_data
      JOIN (SELECT product_id, 'department' AS kind, department AS category FROM dim_product
            UNION ALL
            SELECT product_id, 'commodity', commodity_desc FROM dim_product WHERE has_real_category) USING (product_id)
      WHERE day BETWEEN 1 AND 711 GROUP BY 1, 2, 3)
