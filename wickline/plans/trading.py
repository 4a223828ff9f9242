"""Jobs that backtest stored scores against the archive, with one parameter set or a grid.

Scores are read from the data folder unless `scores_path` points elsewhere, for example to the
output of `score_rows`.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.functions import costs
from wickline.functions.literals import explode_literal_rows
from wickline.operators import ledger, selection, sweeps
from wickline.operators.candles import bar_series, symbols_with_bars
from wickline.operators.lookups import broadcast_if_small
from wickline.operators.metrics import (
    METRICS,
    curve_metrics,
    fill_missing_metrics,
    ledger_metrics,
)
from wickline.operators.portfolio import daily_portfolio
from wickline.operators.runs import (
    validate_runs,
    latest_runs,
    run_notes,
    build_run_pairs,
)
from wickline.operators.series import Series
from wickline.operators.signals import scores_without_bar
from wickline.plans import backtests, stages
from wickline.plans.run_tables import RunTables
from wickline.settings import LEVERAGED_MODE, PLAIN_MODE, Grid, Sizing, Strategy
from wickline.sources.folders import checkpoint
from wickline.sources.tables import read_table
from wickline.sources.workspace import Workspace

COARSE_GRID = Grid(take_profits=(0.0018, 0.0020, 0.0022), thresholds=(0.65, 0.70))


def _read_archive_and_scores(
    spark: SparkSession, data_dir: str, scores_path: str | None
) -> tuple[DataFrame, DataFrame]:
    scores = stages.stored_scores(spark, data_dir, scores_path)
    return read_table(spark, data_dir, "candles"), scores


def _trades(archive: DataFrame, scores: DataFrame, strategy: Strategy) -> Series:
    return ledger.signal_trades(bar_series(archive), scores, strategy)


def trade_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
    scores_path: str | None = None,
) -> DataFrame:
    """Store each symbol's long trades with exits, fees, equity and drawdown, and report metrics."""
    workspace = Workspace(spark, output_dir)
    archive, scores = _read_archive_and_scores(spark, data_dir, scores_path)
    workspace.report("scores_without_bar", scores_without_bar(scores, archive))
    return stages.store_plain_ledger(
        workspace, _trades(archive, scores, strategy), strategy
    )


def leveraged_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
    sizing: Sizing = Sizing(),
    scores_path: str | None = None,
) -> DataFrame:
    """Store each symbol's leveraged trades, compounding capital until the account is depleted."""
    trades = _trades(*_read_archive_and_scores(spark, data_dir, scores_path), strategy)
    return stages.store_leveraged_ledger(
        Workspace(spark, output_dir), trades, strategy, sizing
    )


def symbol_performance(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = Strategy(),
    scores_path: str | None = None,
) -> DataFrame:
    """Return per-symbol backtest metrics for high-confidence trades on high-volatility bars."""
    archive, scores = _read_archive_and_scores(spark, data_dir, scores_path)
    trades = _trades(archive, scores, strategy)
    trades = trades.with_columns(pnl=costs.flat_fee_return(strategy.fee))
    return fill_missing_metrics(
        symbols_with_bars(archive), ledger_metrics(trades), ["symbol"]
    )


def lookahead_bias_audit(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = Strategy(),
    scores_path: str | None = None,
) -> DataFrame:
    """Compare each symbol's metrics with and without timed-out trades.

    A backtest on labelled rows has no timeouts, because undecided rows were dropped using future
    data. The difference between the two variants measures that look-ahead bias.
    """
    trades = _trades(*_read_archive_and_scores(spark, data_dir, scores_path), strategy)
    trades = trades.with_columns(pnl=costs.flat_fee_return(strategy.fee)).checkpointed()
    variants = explode_literal_rows([("all",), ("resolved",)], variant="string")
    variant_trades = trades.expand(variants, "variant").where(
        "variant = 'all' OR result != 'timeout'"
    )
    expected_keys = trades.rows.select("symbol").distinct().select("symbol", variants)
    return fill_missing_metrics(
        expected_keys, ledger_metrics(variant_trades), variant_trades.keys
    )


def scored_sweep(
    spark: SparkSession,
    data_dir: str,
    grid: Grid = Grid(),
    strategy: Strategy = Strategy(),
    scores_path: str | None = None,
) -> DataFrame:
    """Backtest the stored scores over a grid of take-profits, thresholds and modes."""
    archive, scores = _read_archive_and_scores(spark, data_dir, scores_path)
    setups = sweeps.select_trade_setups(
        bar_series(archive), scores, strategy, min(grid.thresholds)
    )
    return sweeps.compute_grid_metrics(
        setups, symbols_with_bars(archive), grid, strategy.fee
    )


def best_parameters(
    spark: SparkSession,
    data_dir: str,
    grid: Grid = Grid(),
    strategy: Strategy = Strategy(),
    places: int = 3,
    scores_path: str | None = None,
) -> DataFrame:
    """Return the top parameter sets by final equity for each symbol and mode."""
    best_params = sweeps.best_settings(
        scored_sweep(spark, data_dir, grid, strategy, scores_path), places
    )
    metric_cols = ("total_trades", "final_equity", "max_drawdown")
    return best_params.select(
        "symbol", "mode", "place", "take_profit", "threshold", *metric_cols
    )


def out_of_sample_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    take_profits: tuple[float, ...] = Grid.take_profits,
    thresholds: tuple[float, ...] = Grid.thresholds,
    folds: int = 5,
    strategy: Strategy = Strategy(),
    scores_path: str | None = None,
) -> DataFrame:
    """Backtest each fold with the symbol's best parameters from prior folds, and store the ledger.

    A sweep selects parameters in sample. This walk-forward test evaluates them out of sample.
    """
    if folds < 2:
        raise ValueError(f"folds must be at least 2, not {folds}")
    workspace = Workspace(spark, output_dir)
    grid = Grid(take_profits, thresholds)
    archive, scores = _read_archive_and_scores(spark, data_dir, scores_path)
    setups = selection.assign_setup_folds(archive, scores, grid, strategy, folds)
    best_params = checkpoint(selection.select_best_settings(setups, grid, strategy))
    trades = selection.fold_ledger(setups, broadcast_if_small(best_params), strategy)
    fold_metrics = curve_metrics(
        workspace.store("out_of_sample_ledger", trades), selection.FOLD_KEY
    )
    chained_equity = F.product("final_equity").over(
        Window.partitionBy("symbol").orderBy("fold")
    )
    return fill_missing_metrics(
        best_params, fold_metrics, selection.FOLD_KEY
    ).withColumn("chained_equity", chained_equity)


def results_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = Grid(),
    coarse_first: bool = True,
    strategy: Strategy = Strategy(),
    scores_path: str | None = None,
) -> DataFrame:
    """Append a sweep to the history table, then export the full history as CSV and return it.

    With `coarse_first`, a coarse-grid sweep is appended before the full one.
    """
    grids = (
        (replace(COARSE_GRID, leverage=grid.leverage), grid)
        if coarse_first
        else (grid,)
    )
    workspace = Workspace(spark, output_dir)
    archive, scores = _read_archive_and_scores(spark, data_dir, scores_path)
    min_threshold = min(min(grid.thresholds) for grid in grids)
    setups = sweeps.select_trade_setups(
        bar_series(archive), scores, strategy, min_threshold
    ).checkpointed()
    symbols = symbols_with_bars(archive)
    results = (
        sweeps.compute_grid_metrics(setups, symbols, grid, strategy.fee)
        for grid in grids
    )
    return stages.append_sweep_history(workspace, "sweep_history", *results).read()


def rerun_backtests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
    scores_path: str | None = None,
) -> DataFrame:
    """Rerun each recorded backtest configuration on current data, quarantining invalid runs."""
    runs = validate_runs(read_table(spark, data_dir, "backtest_runs"))
    Workspace(spark, output_dir).quarantine("backtest_runs", runs.where("NOT valid"))
    runs = runs.where("valid")
    min_thresholds = broadcast_if_small(
        runs.groupBy("symbol").agg(F.min("threshold").alias("lowest"))
    )
    archive, scores = _read_archive_and_scores(spark, data_dir, scores_path)
    bars = bar_series(archive.join(min_thresholds, "symbol", "left_semi"))
    eligible_scores = scores.join(min_thresholds, "symbol").where("prob > lowest")
    setups = sweeps.select_trade_setups(bars, eligible_scores, strategy, threshold=-1.0)
    return sweeps.compute_rerun_metrics(setups, runs, strategy.fee)


def portfolio_equity(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = Strategy(),
    scores_path: str | None = None,
) -> DataFrame:
    """Compute daily portfolio equity with equal capital per symbol, against buy-and-hold."""
    archive, scores = _read_archive_and_scores(spark, data_dir, scores_path)
    trades = _trades(archive, scores, strategy).rows
    return daily_portfolio(
        archive, trades.withColumn("pnl", costs.flat_fee_return(strategy.fee))
    )


def record_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    written_at: datetime = datetime(2025, 8, 1),
    strategy: Strategy = Strategy(),
    sizing: Sizing = Sizing(),
    scores_path: str | None = None,
) -> DataFrame:
    """Record each symbol's unleveraged and leveraged backtests as runs and return a run report.

    `output_dir` can then be the data folder of any job that reads runs. Unleveraged runs are
    timestamped `written_at` (UTC if naive), and leveraged runs one second later. Recording is
    idempotent: a run is skipped if one with the same timestamp, parameters and trades exists.
    """
    workspace = Workspace(spark, output_dir)
    archive, scores = _read_archive_and_scores(spark, data_dir, scores_path)
    trades = _trades(archive, scores, strategy).checkpointed()
    plain_df = ledger.flat_fee_ledger(trades, strategy.fee).withColumn(
        "mode", F.lit(PLAIN_MODE)
    )
    leveraged_df = ledger.margin_ledger(trades, strategy.fee, sizing)
    leveraged_df = leveraged_df.withColumn("mode", F.lit(LEVERAGED_MODE))
    combined_df = leveraged_df.unionByName(plain_df, allowMissingColumns=True)
    trade_log = combined_df.select(
        "symbol", "mode", "entry_time", *ledger.FILL_COLUMNS, "pnl", "leverage"
    )
    notes_df = checkpoint(run_notes(symbols_with_bars(archive), trades.rows, strategy))
    runs = build_run_pairs(notes_df, strategy, sizing, written_at)
    return _build_run_report(
        spark, workspace.root, RunTables(workspace, data_dir).record(runs, trade_log)
    )


def _build_run_report(
    spark: SparkSession, data_dir: str, chosen: DataFrame
) -> DataFrame:
    """Enrich the chosen runs with metrics, drawdown and run counts, and a latest-run flag."""
    runs = read_table(spark, data_dir, "backtest_runs")
    episode_counts = (
        backtests.drawdown_episodes(spark, data_dir).groupBy("run_id").count()
    )
    return (
        chosen.join(backtests.backtest_metrics(spark, data_dir), "run_id")
        .join(episode_counts.toDF("run_id", "episodes"), "run_id", "left")
        .join(runs.groupBy("symbol").count().toDF("symbol", "symbol_runs"), "symbol")
        .join(latest_runs(runs).selectExpr("symbol", "run_id AS latest_id"), "symbol")
        .selectExpr(
            "symbol",
            "mode",
            "run_id",
            "written_at",
            *METRICS,
            "leverage_used",
            "nvl(episodes, 0) AS episodes",
            "symbol_runs",
            "run_id = latest_id AS latest",
        )
    )
