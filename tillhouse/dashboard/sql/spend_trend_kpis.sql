-- uses: sales_measures_by_slicer
SELECT year_slicer, trend_slicer, total_sales, active_households, yoy_growth, hh_growing, hh_declining
FROM sales_measures_by_slicer
