-- uses: serving_features
WITH targets AS (SELECT unnest(range(16, 26)) / 1e4 AS take_profit),
counted AS (
  SELECT symbol, ts AS entry_time, unnest(range(16, 26)) / 1e4 AS take_profit FROM serving_features
)
SELECT symbol, take_profit, count(*) FILTER (result = 'tp') AS tp_first,
       count(*) FILTER (result = 'sl') AS sl_first, count(*) - tp_first - sl_first AS undecided,
       tp_first / nullif(tp_first + sl_first, 0) AS hit_rate
FROM counted LEFT JOIN ($exits) USING (symbol, entry_time, take_profit)
GROUP BY symbol, take_profit
