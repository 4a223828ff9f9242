SELECT DISTINCT * FROM logged_signals WHERE isfinite(probability) AND probability BETWEEN 0 AND 1
