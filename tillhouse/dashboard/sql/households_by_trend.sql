-- uses: sliced_households
SELECT year_slicer, trend_slicer, hh_trend, count(*) AS households FROM sliced_households GROUP BY ALL
