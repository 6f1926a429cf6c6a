-- uses: sliced_commodity_years
SELECT year_slicer, trend_slicer,
       row_number() OVER (PARTITION BY year_slicer, trend_slicer ORDER BY ratio_of_cents, commodity_desc) AS rank,
       commodity_desc, y1::DOUBLE AS sales_y1, coalesce(y2, 0)::DOUBLE AS sales_y2, growth
FROM sliced_commodity_years WHERE hh_trend = 'Declining' AND y1 <> 0 QUALIFY rank <= 20
