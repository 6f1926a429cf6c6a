WITH cells AS (
    SELECT 'transaction_data' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM transaction_data)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'causal_data', * FROM (SELECT COLUMNS(*)::VARCHAR FROM causal_data)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'product', * FROM (SELECT COLUMNS(*)::VARCHAR FROM product)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'hh_demographic', * FROM (SELECT COLUMNS(*)::VARCHAR FROM hh_demographic)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'campaign_desc', * FROM (SELECT COLUMNS(*)::VARCHAR FROM campaign_desc)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'campaign_table', * FROM (SELECT COLUMNS(*)::VARCHAR FROM campaign_table)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'coupon', * FROM (SELECT COLUMNS(*)::VARCHAR FROM coupon)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'coupon_redempt', * FROM (SELECT COLUMNS(*)::VARCHAR FROM coupon_redempt)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT table_name, column_name, count(cells.table_name) AS row_count, row_count - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       min(if(data_type = 'VARCHAR', NULL, value)::DOUBLE) AS min_value,
       max(if(data_type = 'VARCHAR', NULL, value)::DOUBLE) AS max_value
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('transaction_data', 'causal_data', 'product', 'hh_demographic', 'campaign_desc',
                     'campaign_table', 'coupon', 'coupon_redempt')
GROUP BY 1, 2
