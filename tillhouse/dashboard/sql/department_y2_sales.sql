-- uses: slicer_states, sliced_lines
SELECT * FROM slicer_states
JOIN (SELECT trend_slicer, department, sum(sales_value)::DOUBLE AS sales_y2
      FROM sliced_lines WHERE has_real_category AND year_slicer = 'Y2' GROUP BY ALL) USING (trend_slicer)
WHERE sales_y2 IS NOT NULL
