-- Each answer of each surveyed shopper.
-- uses: dim_household
SELECT household_key, attribute, value
FROM (SELECT * FROM dim_household WHERE has_demographics)
UNPIVOT (value FOR attribute IN (age_desc, marital_status_code, income_desc, homeowner_desc, hh_comp_desc,
                                 household_size_desc, kid_category_desc))
