-- uses: sliced_lines
SELECT year_slicer, trend_slicer, 15 - grouping(s.income_desc, s.hh_comp_desc, s.age_desc, s.department) AS split_by,
       coalesce(s.income_desc, '(all)') AS income_desc, coalesce(s.hh_comp_desc, '(all)') AS hh_comp_desc,
       coalesce(s.age_desc, '(all)') AS age_desc, coalesce(s.department, '(all)') AS department,
       sum(sales_value)::DOUBLE AS total_sales
FROM sliced_lines AS s WHERE has_demographics
GROUP BY year_slicer, trend_slicer, CUBE (s.income_desc, s.hh_comp_desc, s.age_desc, s.department)
