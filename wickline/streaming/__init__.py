"""Building blocks of the streaming jobs."""
