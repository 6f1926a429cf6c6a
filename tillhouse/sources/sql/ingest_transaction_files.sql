-- uses: delivered_lines
SELECT * EXCLUDE (delivered_at)
         REPLACE (sales_value::DOUBLE AS sales_value, retail_disc::DOUBLE AS retail_disc,
                  coupon_disc::DOUBLE AS coupon_disc, coupon_match_disc::DOUBLE AS coupon_match_disc)
FROM delivered_lines
