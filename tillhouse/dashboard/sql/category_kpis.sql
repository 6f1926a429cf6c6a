-- uses: slicer_states, sliced_lines, sliced_commodity_years
SELECT * FROM slicer_states
LEFT JOIN (SELECT year_slicer, trend_slicer, sum(sales_value)::DOUBLE AS total_sales
           FROM sliced_lines WHERE has_real_category GROUP BY ALL) USING (year_slicer, trend_slicer)
LEFT JOIN (SELECT year_slicer, trend_slicer, sum(y1)::DOUBLE AS sales_y1, sum(y2)::DOUBLE AS sales_y2
           FROM sliced_commodity_years GROUP BY ALL) USING (year_slicer, trend_slicer)
