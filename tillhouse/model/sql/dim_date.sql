SELECT day_idx, (day_idx + 6) // 7 AS week_no, (day_idx + 364) // 365 AS year_idx,
       (day_idx + 181) // 182 AS half_idx, (day_idx + 90) // 91 AS quarter_idx, (day_idx + 29) // 30 AS month_idx,
       (day_idx - 1) % 7 + 1 AS day_of_week,
       strftime(DATE '2019-12-31' + day_idx::INTEGER, '%Y-%m-%d') AS anchor_date,
       strftime(DATE '2019-12-31' + day_idx::INTEGER, '%Y-%m') AS year_month,
       'Y' || ((day_idx + 364) // 365) AS year_label,
       printf('W%03d', (day_idx + 6) // 7) AS week_label
FROM range(1, 712) AS days(day_idx)
