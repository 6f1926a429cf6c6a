-- Dividing whole cents gives equal fractions the same double.
-- uses: commodity_growth
SELECT hh_trend,
       row_number() OVER (PARTITION BY hh_trend
                          ORDER BY if(hh_trend = 'Growing', -1, 1) * (100 * y2)::BIGINT / (100 * y1)::BIGINT,
                                   commodity_desc) AS rank,
       commodity_desc, y1::DOUBLE AS sales_y1, y2::DOUBLE AS sales_y2, growth
FROM commodity_growth
WHERE hh_trend IN ('Growing', 'Declining') AND y1 <> 0
QUALIFY rank <= 20
