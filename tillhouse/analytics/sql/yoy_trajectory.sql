-- uses: dim_date
SELECT week_of_year, days_y1, days_y2, y1::DOUBLE AS sales_y1, y2::DOUBLE AS sales_y2,
       CASE WHEN y1 > 0 AND days_y1 = days_y2 THEN (y2 - y1)::DOUBLE / y1::DOUBLE END AS growth
FROM (SELECT (day_idx - 365 * (year_idx - 1) + 6) // 7 AS week_of_year,
             count(DISTINCT day_idx) FILTER (year_idx = 1) AS days_y1,
             count(DISTINCT day_idx) FILTER (year_idx = 2) AS days_y2,
             coalesce(sum(sales_value) FILTER (year_idx = 1), 0) AS y1,
             coalesce(sum(sales_value) FILTER (year_idx = 2), 0) AS y2
      FROM dim_date LEFT JOIN transaction_data ON day = day_idx GROUP BY 1)
