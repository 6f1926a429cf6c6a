SELECT product_id, manufacturer,
       coalesce(department, '(unknown)') AS department,
       coalesce(brand, '(unknown)') AS brand,
       coalesce(commodity_desc, '(unknown)') AS commodity_desc,
       coalesce(sub_commodity_desc, '(unknown)') AS sub_commodity_desc,
       regexp_replace(coalesce(curr_size_of_product, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
           AS curr_size_of_product,
       coalesce(commodity_desc, '') NOT ILIKE '%no commodity%'
           AND coalesce(sub_commodity_desc, '') NOT ILIKE '%no subcommodity%' AS has_real_category,
       coalesce(brand = 'Private', false) AS is_private_brand
FROM product
