SELECT run_id, total_trades, win_rate, profit_factor, expectancy, final_equity, max_drawdown,
       CASE WHEN leverages IS NULL THEN coalesce(leverage, mode_leverage)
            WHEN len(leverages) = 1 THEN leverages[1] END AS leverage_used,
       CASE WHEN len(leverages) > 1
            THEN 'mixed(' || array_to_string([printf('%.15gx', x) FOR x IN leverages], ',') || ')'
       END AS leverage_label
FROM ($run_metrics)
