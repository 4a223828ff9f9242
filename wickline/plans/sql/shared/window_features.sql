-- The serving features over the table `series`, whose bars are keyed by `id` and numbered by `n`.
WITH steps AS (
  SELECT *, ln(close / lag(close) OVER w) AS log_ret_1, close - lag(close) OVER w AS move,
         greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) AS tr
  FROM series
  WINDOW w AS (PARTITION BY id ORDER BY n)
), windows AS (
  SELECT id, n, ts, close, log_ret_1,
         ln(close / lag(close, 3) OVER w) AS log_ret_3,
         ln(close / lag(close, 5) OVER w) AS log_ret_5,
         close - open AS candle_body, high - low AS candle_range,
         100 * sum(greatest(move, 0)) OVER w5 / sum(abs(move)) OVER w5 AS rsi_5,
         100 * sum(greatest(move, 0)) OVER w9 / sum(abs(move)) OVER w9 AS rsi_9,
         100 * sum(greatest(move, 0)) OVER w14 / sum(abs(move)) OVER w14 AS rsi_14,
         list_reverse(list(close) OVER (w ROWS 199 PRECEDING)) AS closes,
         avg(tr) OVER (w ROWS 6 PRECEDING) AS atr_7, avg(tr) OVER w14 AS atr_14,
         stddev_samp(log_ret_1) OVER w5 AS ret_std_5,
         stddev_samp(log_ret_1) OVER (w ROWS 14 PRECEDING) AS ret_std_15,
         (volume - avg(volume) OVER w20) / stddev_samp(volume) OVER w20 AS vol_zscore
  FROM steps
  WINDOW w AS (PARTITION BY id ORDER BY n), w5 AS (w ROWS 4 PRECEDING), w9 AS (w ROWS 8 PRECEDING),
         w14 AS (w ROWS 13 PRECEDING), w20 AS (w ROWS 19 PRECEDING)
  QUALIFY n >= 20 AND max(abs(move)) OVER w5 > 0 AND min(volume) OVER w20 < max(volume) OVER w20
), weighted AS (
  SELECT *, [pow(1 - 2 / 10, i) FOR i IN range(len(closes))] AS fast,
         [pow(1 - 2 / 22, i) FOR i IN range(len(closes))] AS slow
  FROM windows
)
SELECT id, n, ts, log_ret_1, log_ret_3, log_ret_5, candle_body, candle_range, rsi_5, rsi_9, rsi_14,
       close - list_dot_product(closes, fast) / list_sum(fast) AS ema9_dist,
       close - list_dot_product(closes, slow) / list_sum(slow) AS ema21_dist,
       atr_7, atr_14, ret_std_5, ret_std_15, vol_zscore, (vol_zscore > 2)::INT AS vol_spike
FROM weighted
