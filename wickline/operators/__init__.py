"""Storage-independent transformations of candles, scores and trades."""
