SELECT DISTINCT * FROM logged_signals
WHERE isfinite(probability) AND probability > 0.65 AND probability <= 1
