-- Both years of each real commodity and trend, repeated under every choice of the year slicer.
-- uses: slicer_states, sliced_lines
SELECT * FROM slicer_states
JOIN (SELECT trend_slicer, hh_trend, commodity_desc, sum(sales_value) FILTER (year_slicer = 'Y1') AS y1,
             sum(sales_value) FILTER (year_slicer = 'Y2') AS y2,
             (coalesce(y2, 0) - y1)::DOUBLE / nullif(y1, 0)::DOUBLE AS growth,
             (100 * coalesce(y2, 0))::BIGINT / nullif(100 * y1, 0)::BIGINT AS ratio_of_cents
      FROM sliced_lines WHERE has_real_category AND year_slicer <> 'All' GROUP BY 1, 2, 3) USING (trend_slicer)
