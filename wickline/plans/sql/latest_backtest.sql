SELECT symbol, run_id, mode, written_at, total_trades, win_rate, profit_factor, expectancy,
       final_equity, max_drawdown,
       CASE WHEN leverages IS NULL THEN mode_leverage
            WHEN len(leverages) = 1 THEN leverages[1] END AS leverage_used
FROM ($run_metrics)
QUALIFY row_number() OVER (
  PARTITION BY symbol ORDER BY written_at DESC, mode = 'No Leverage' DESC, run_id DESC
) = 1
