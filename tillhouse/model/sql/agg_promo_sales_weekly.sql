-- uses: sold_product_weeks
SELECT * REPLACE (sales::DOUBLE AS sales) FROM sold_product_weeks
