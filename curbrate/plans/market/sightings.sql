-- The posted rates that can be used.
SELECT * FROM posted_rates
WHERE lot_id IS NOT NULL AND observed_at IS NOT NULL AND isfinite(hourly_rate) AND hourly_rate > 0
