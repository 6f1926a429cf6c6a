SELECT campaign, description AS campaign_type, start_day, end_day, end_day - start_day AS duration_days,
       floor((start_day - 1) / 7)::BIGINT + 1 AS start_week, floor((end_day - 1) / 7)::BIGINT + 1 AS end_week,
       end_day > 711 AS extends_past_observation,
       row_number() OVER (ORDER BY start_day, campaign) AS start_order
FROM campaign_desc
