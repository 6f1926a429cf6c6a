-- uses: dim_product
SELECT count(*) AS products, count(DISTINCT department) AS departments, count(DISTINCT commodity_desc) AS commodities,
       count(DISTINCT sub_commodity_desc) AS sub_commodities, count(DISTINCT manufacturer) AS manufacturers,
       count(*) FILTER (brand = 'National') AS national_products,
       count(*) FILTER (brand = 'Private') AS private_products,
       products - national_products - private_products AS other_brand_products,
       private_products / nullif(products, 0) AS private_share,
       count(*) FILTER (product_id IN (SELECT product_id FROM transaction_data)) AS sold_products
FROM dim_product
