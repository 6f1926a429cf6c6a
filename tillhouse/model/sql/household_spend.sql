-- Yearly spend and trend per household, with money still exact.
SELECT *, spend_y1 + spend_y2 AS spend_total, spend_y2 - spend_y1 AS spend_delta,
       CASE WHEN spend_y1 > 0 THEN (spend_y2 - spend_y1)::DOUBLE / spend_y1::DOUBLE END AS spend_delta_pct,
       CASE WHEN spend_y1 = 0 AND spend_y2 = 0 THEN 'Inactive'
            WHEN spend_y1 = 0 THEN 'New'
            WHEN spend_y2 = 0 THEN 'Lost'
            WHEN spend_y1 > 0 AND 20 * spend_y2 > 21 * spend_y1 THEN 'Growing'
            WHEN spend_y1 > 0 AND 20 * spend_y2 < 19 * spend_y1 THEN 'Declining'
            ELSE 'Flat' END AS hh_trend
FROM (SELECT household_key,
             coalesce(sum(sales_value) FILTER (day BETWEEN 1 AND 365), 0) AS spend_y1,
             coalesce(sum(sales_value) FILTER (day BETWEEN 366 AND 730), 0) AS spend_y2,
             count(DISTINCT basket_id) AS basket_count, min(day) AS first_day, max(day) AS last_day
      FROM transaction_data GROUP BY 1)
