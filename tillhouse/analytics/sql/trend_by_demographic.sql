-- uses: surveyed_answers, household_spend
SELECT attribute, value, count(*) AS households,
       count(*) FILTER (hh_trend = 'Growing') AS hh_growing, count(*) FILTER (hh_trend = 'Declining') AS hh_declining,
       count(*) FILTER (hh_trend = 'Flat') AS hh_flat, count(*) FILTER (hh_trend = 'New') AS hh_new,
       count(*) FILTER (hh_trend = 'Lost') AS hh_lost, count(*) FILTER (hh_trend = 'Inactive') AS hh_inactive
FROM surveyed_answers JOIN household_spend USING (household_key) GROUP BY 1, 2
