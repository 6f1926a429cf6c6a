-- uses: sales_lines
SELECT * REPLACE (sales_value::DOUBLE AS sales_value, retail_disc::DOUBLE AS retail_disc,
                  coupon_disc::DOUBLE AS coupon_disc, coupon_match_disc::DOUBLE AS coupon_match_disc,
                  gross_sales::DOUBLE AS gross_sales, total_disc::DOUBLE AS total_disc)
FROM sales_lines
