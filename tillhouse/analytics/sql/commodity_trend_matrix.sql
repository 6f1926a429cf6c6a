-- uses: commodity_growth
SELECT commodity_desc,
       max(growth) FILTER (hh_trend = 'Growing') AS growth_growing,
       max(growth) FILTER (hh_trend = 'Declining') AS growth_declining,
       max(growth) FILTER (hh_trend = 'Flat') AS growth_flat,
       max(growth) FILTER (hh_trend = 'New') AS growth_new,
       max(growth) FILTER (hh_trend = 'Lost') AS growth_lost,
       max(growth) FILTER (hh_trend = 'Inactive') AS growth_inactive
FROM commodity_growth GROUP BY 1
