SELECT promo_kind, coalesce(code, '') AS code, count(*) AS row_count,
       count(DISTINCT (product_id, week_no)) AS product_weeks, count(DISTINCT store_id) AS stores,
       (SELECT count(DISTINCT (product_id, week_no)) FROM causal_data) AS all_product_weeks
FROM (SELECT *, unnest(['display', 'mailer']) AS promo_kind, unnest([display, mailer]) AS code FROM causal_data)
GROUP BY 1, 2
