-- uses: sliced_contacts, sliced_lines, sliced_redemptions
SELECT year_slicer, trend_slicer, exposed_sales, unexposed_sales,
       coalesce(exposed_sales / nullif(reached, 0), 0) / nullif(unexposed_sales / nullif(everyone - reached, 0), 0) - 1
           AS marketing_lift,
       coalesce(redeeming, 0) AS households_redeeming, households_redeeming / nullif(reached, 0) AS redemption_rate
FROM sliced_contacts
LEFT JOIN (SELECT year_slicer, trend_slicer, (sum(sales_value) FILTER (exposed))::DOUBLE AS exposed_sales,
                  (sum(sales_value) FILTER (NOT exposed))::DOUBLE AS unexposed_sales
           FROM sliced_lines GROUP BY ALL) USING (year_slicer, trend_slicer)
LEFT JOIN (SELECT year_slicer, trend_slicer, count(DISTINCT household_key) AS redeeming
           FROM sliced_redemptions GROUP BY ALL) USING (year_slicer, trend_slicer)
