-- uses: scored_sweep
SELECT symbol, mode,
       row_number() OVER (
         PARTITION BY symbol, mode
         ORDER BY printf('%.8e', final_equity)::DOUBLE DESC, take_profit, threshold
       )::INT AS place,
       take_profit, threshold, total_trades, final_equity, max_drawdown
FROM scored_sweep
WHERE total_trades > 0
QUALIFY place <= 3
