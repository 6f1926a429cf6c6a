SELECT product_id, week_no,
       stores_on_display > 0 AS on_display_any_store, stores_in_mailer > 0 AS in_mailer_any_store,
       stores_on_display, stores_in_mailer, total_stores,
       stores_on_display / total_stores AS display_share, stores_in_mailer / total_stores AS mailer_share
FROM (SELECT product_id, week_no,
             count(*) FILTER (display IS DISTINCT FROM '0') AS stores_on_display,
             count(*) FILTER (mailer IS DISTINCT FROM '0') AS stores_in_mailer,
             count(DISTINCT store_id) AS total_stores
      FROM causal_data GROUP BY 1, 2)
