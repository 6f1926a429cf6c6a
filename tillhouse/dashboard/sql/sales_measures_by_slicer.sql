-- uses: slicer_states, sliced_lines, household_spend
SELECT year_slicer, trend_slicer, total_sales, coalesce(baskets, 0) AS total_baskets,
       coalesce(households, 0) AS active_households, total_sales / baskets AS avg_basket_value,
       total_sales / households AS spend_per_household, y1::DOUBLE AS sales_y1, y2::DOUBLE AS sales_y2,
       (coalesce(y2, 0) - y1)::DOUBLE / nullif(y1, 0)::DOUBLE AS yoy_growth,
       (SELECT count(*) FROM household_spend WHERE hh_trend = 'Growing') AS hh_growing,
       (SELECT count(*) FROM household_spend WHERE hh_trend = 'Declining') AS hh_declining,
       (SELECT count(*) FROM household_spend WHERE hh_trend = 'Flat') AS hh_flat
FROM slicer_states
LEFT JOIN (SELECT year_slicer, trend_slicer, sum(sales_value)::DOUBLE AS total_sales,
                  count(DISTINCT basket_id) AS baskets, count(DISTINCT household_key) AS households
           FROM sliced_lines GROUP BY ALL) USING (year_slicer, trend_slicer)
LEFT JOIN (SELECT trend_slicer, sum(sales_value) FILTER (year_slicer = 'Y1') AS y1,
                  sum(sales_value) FILTER (year_slicer = 'Y2') AS y2
           FROM sliced_lines GROUP BY ALL) USING (trend_slicer)
