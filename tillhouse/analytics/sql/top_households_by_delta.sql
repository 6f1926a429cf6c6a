-- uses: household_spend
SELECT row_number() OVER (ORDER BY h.spend_delta DESC, household_key) AS rank, household_key,
       spend_y1::DOUBLE AS spend_y1, spend_y2::DOUBLE AS spend_y2, spend_delta::DOUBLE AS spend_delta,
       spend_delta_pct, hh_trend
FROM household_spend AS h
QUALIFY rank <= 25
