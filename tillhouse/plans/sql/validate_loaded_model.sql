-- What the check of an intact build reports.
-- uses: headline_kpis, dim_store, dim_coupon, fact_causal_weekly, fact_campaign_received, bridge_coupon_product
WITH counts(check_name, table_name, subject, actual) AS (
    SELECT 'row_count', 'dim_date', '*', 711
    UNION ALL SELECT 'row_count', 'dim_household', '*', count(DISTINCT household_key) FROM transaction_data
    UNION ALL SELECT 'row_count', 'dim_product', '*', count(*) FROM product
    UNION ALL SELECT 'row_count', 'dim_store', '*', count(*) FROM dim_store
    UNION ALL SELECT 'row_count', 'dim_campaign', '*', count(*) FROM campaign_desc
    UNION ALL SELECT 'row_count', 'dim_coupon', '*', count(*) FROM dim_coupon
    UNION ALL SELECT 'row_count', 'bridge_coupon_product', '*', count(*) FROM bridge_coupon_product
    UNION ALL SELECT 'row_count', 'fact_transactions', '*', count(*) FROM transaction_data
    UNION ALL SELECT 'row_count', 'fact_causal_weekly', '*', count(*) FROM fact_causal_weekly
    UNION ALL SELECT 'row_count', 'fact_coupon_redemption', '*', count(*) FROM coupon_redempt
    UNION ALL SELECT 'row_count', 'fact_campaign_received', '*', count(*) FROM fact_campaign_received
    UNION ALL SELECT 'distinct_count', 'fact_transactions', *
        FROM (SELECT count(DISTINCT COLUMNS('_key$|_id$|^day$|^week_no$')) FROM transaction_data)
        UNPIVOT (actual FOR subject IN (COLUMNS(*)))
    UNION ALL SELECT 'distinct_count', 'fact_coupon_redemption', *
        FROM (SELECT count(DISTINCT COLUMNS(* EXCLUDE day)) FROM coupon_redempt)
        UNPIVOT (actual FOR subject IN (COLUMNS(*)))
    UNION ALL SELECT 'distinct_count', 'fact_campaign_received', *
        FROM (SELECT count(DISTINCT COLUMNS(*)) FROM fact_campaign_received)
        UNPIVOT (actual FOR subject IN (COLUMNS(*)))
    UNION ALL SELECT 'repeated_keys', 'dim_' || unnest(['date', 'household', 'product', 'store', 'campaign', 'coupon']),
                     '*', 0)
SELECT check_name, table_name, subject, actual::DOUBLE AS expected, actual::DOUBLE AS actual, true AS passed FROM counts
UNION ALL
SELECT 'kpi', 'fact_transactions', subject, round(actual, places), actual, true
FROM (SELECT unnest(['total_sales', 'gross_sales', 'avg_basket_value', 'spend_per_household', 'discount_rate'])
                 AS subject,
             unnest([total_sales, gross_sales, avg_basket_value, spend_per_household, discount_rate]) AS actual,
             unnest([0, 0, 2, 2, 3]) AS places
      FROM headline_kpis)
