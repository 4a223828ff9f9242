-- uses: bars
SELECT symbol, ts, volume,
       CASE WHEN n >= 20 AND min(volume) OVER w < max(volume) OVER w
            THEN (volume - avg(volume) OVER w) / stddev_samp(volume) OVER w END AS vol_zscore,
       coalesce(vol_zscore > 2, false)::INT AS vol_spike
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY n ROWS 19 PRECEDING)
