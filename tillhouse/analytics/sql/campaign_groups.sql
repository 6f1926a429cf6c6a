-- Each campaign under its type and under the total.
SELECT *, unnest([false, true]) AS is_total, unnest([coalesce(description, '(unknown)'), '(all)']) AS campaign_type
FROM campaign_desc
