-- uses: surveyed_answers, household_spend
WITH deviations AS (
    SELECT attribute, value,
           cents - avg(cents) OVER (PARTITION BY attribute) AS from_all,
           cents - avg(cents) OVER (PARTITION BY attribute, value) AS from_group
    FROM surveyed_answers
    JOIN (SELECT household_key, (100 * spend_total)::BIGINT AS cents FROM household_spend) USING (household_key)),
squares AS (
    SELECT attribute, count(value) AS n, count(DISTINCT value) AS k,
           sum(from_all ** 2) AS total, sum(from_group ** 2) AS inside
    FROM (SELECT unnest(['age_desc', 'marital_status_code', 'income_desc', 'homeowner_desc', 'hh_comp_desc',
                         'household_size_desc', 'kid_category_desc']) AS attribute)
    LEFT JOIN deviations USING (attribute) GROUP BY 1)
SELECT attribute, n AS households, k AS group_count, (total - inside) / nullif(total, 0) AS eta_squared,
       CASE WHEN k > 1 AND n > k AND inside > 0 THEN (total - inside) / (k - 1) / (inside / (n - k)) END AS f_statistic
FROM squares
