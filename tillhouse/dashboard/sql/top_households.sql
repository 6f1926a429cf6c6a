-- uses: sliced_households
SELECT year_slicer, trend_slicer,
       row_number() OVER (PARTITION BY year_slicer, trend_slicer ORDER BY spend_delta DESC, household_key) AS rank,
       household_key, spend_y1, spend_y2, spend_delta, spend_delta_pct, hh_trend
FROM sliced_households QUALIFY rank <= 25
