-- uses: household_category_trends
SELECT household_key, category AS department, y1::DOUBLE AS spend_y1, y2::DOUBLE AS spend_y2,
       (y2 - y1)::DOUBLE / nullif(y1, 0)::DOUBLE AS growth, trend
FROM household_category_trends WHERE kind = 'department'
