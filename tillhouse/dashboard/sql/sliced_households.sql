-- Each household under every slicer state that shows it. The year slicer doesn't reach households.
-- uses: slicer_states, dim_household
SELECT * FROM slicer_states JOIN dim_household ON trend_slicer IN ('All', hh_trend)
