-- uses: category_kpis, promotion_kpis_by_year
SELECT year_slicer, trend_slicer, weeks_on_display, weeks_in_mailer, category_kpis.total_sales
FROM category_kpis JOIN promotion_kpis_by_year USING (year_slicer)
