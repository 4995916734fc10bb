-- uses: competitor_price_weighted
SELECT *
FROM competitor_price_weighted
WHERE t <= (SELECT max(ts) FROM complete_readings WHERE lot_id IS NOT NULL)
