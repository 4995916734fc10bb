-- The parameter sets whose numbers are all finite.
SELECT * FROM price_settings WHERE isfinite(COLUMNS(* EXCLUDE (setting_id, setting_name)))
