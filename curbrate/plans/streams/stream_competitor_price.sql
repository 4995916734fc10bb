-- uses: competitor_price
SELECT * EXCLUDE (competitor_mean)
FROM competitor_price
WHERE t <= (SELECT max(ts) FROM complete_readings WHERE lot_id IS NOT NULL)
