-- uses: commodity_growth
WITH totals AS (
    SELECT commodity_desc,
           sum(if(hh_trend = 'Growing', y1, 0)) AS g1, sum(if(hh_trend = 'Growing', y2, 0)) AS g2,
           sum(if(hh_trend = 'Declining', y1, 0)) AS d1, sum(if(hh_trend = 'Declining', y2, 0)) AS d2
    FROM commodity_growth GROUP BY 1),
winners AS (SELECT commodity_desc, row_number() OVER (ORDER BY g2 - g1 DESC, commodity_desc) AS winner_rank
            FROM totals WHERE g1 >= 5000),
losers AS (SELECT commodity_desc, row_number() OVER (ORDER BY d2 - d1, commodity_desc) AS loser_rank
           FROM totals WHERE d1 >= 5000)
SELECT commodity_desc,
       g1::DOUBLE AS growing_y1, g2::DOUBLE AS growing_y2, (g2 - g1)::DOUBLE AS growing_delta, winner_rank,
       d1::DOUBLE AS declining_y1, d2::DOUBLE AS declining_y2, (d2 - d1)::DOUBLE AS declining_delta, loser_rank,
       coalesce(winner_rank <= 5 AND loser_rank <= 5, false) AS diverges
FROM totals LEFT JOIN winners USING (commodity_desc) LEFT JOIN losers USING (commodity_desc)
