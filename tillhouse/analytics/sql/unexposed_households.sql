-- uses: dim_household, observed_mailings
SELECT * FROM dim_household WHERE household_key NOT IN (SELECT household_key FROM observed_mailings)
