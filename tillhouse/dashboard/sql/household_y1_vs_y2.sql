-- uses: household_spend
SELECT household_key, spend_y1::DOUBLE AS spend_y1, spend_y2::DOUBLE AS spend_y2, hh_trend FROM household_spend
