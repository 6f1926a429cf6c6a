-- uses: dim_household
SELECT 15 - grouping(s.income_desc, s.hh_comp_desc, s.age_desc, s.department) AS split_by,
       coalesce(s.income_desc, '(all)') AS income_desc, coalesce(s.hh_comp_desc, '(all)') AS hh_comp_desc,
       coalesce(s.age_desc, '(all)') AS age_desc, coalesce(s.department, '(all)') AS department,
       sum(sales_value)::DOUBLE AS total_sales, count(DISTINCT household_key) AS households
FROM (SELECT * REPLACE (coalesce(department, '(unknown)') AS department)
      FROM transaction_data JOIN dim_household USING (household_key) LEFT JOIN product USING (product_id)
      WHERE has_demographics) AS s
GROUP BY CUBE (s.income_desc, s.hh_comp_desc, s.age_desc, s.department)
HAVING count(*) > 0
