"""Walk-forward optimization: select each symbol's settings on past trades and test out of sample."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions import barriers, costs
from wickline.functions.literals import explode_literal_rows
from wickline.functions.validity import is_valid_bar
from wickline.operators.candles import bar_series, series_by_symbol
from wickline.operators.labels import following_bars
from wickline.operators.ledger import (
    CURVE_COLUMNS,
    FILL_COLUMNS,
    with_drawdown,
    with_equity,
)
from wickline.operators.lookups import broadcast_if_small
from wickline.operators.metrics import compounded_equity
from wickline.operators.series import Series
from wickline.operators.signals import entries, with_scores
from wickline.operators.splits import with_block
from wickline.schemas import BAR_KEY
from wickline.settings import Grid, Strategy
from wickline.sources.folders import checkpoint

FOLD_KEY = ("symbol", "fold")

# Relative tolerance within which a past equity counts as tied with the best.
_TIE_TOLERANCE = 1e-9


def assign_setup_folds(
    candles: DataFrame,
    scores: DataFrame,
    grid: Grid,
    strategy: Strategy,
    num_folds: int,
) -> Series:
    """Return the bars traded under any setting, with their `fold` and the symbol's fold `starts`.

    Folds are equal-sized, consecutive blocks of a symbol's scored bars. Empty folds have a null start.
    """
    bar_keys = candles.where(is_valid_bar()).select(*BAR_KEY).distinct()
    blocks = with_block(
        series_by_symbol(checkpoint(with_scores(bar_keys, scores).drop("prob"))),
        num_folds,
    )
    start_exprs = (
        F.expr(f"min(ts) FILTER (WHERE block = {fold})") for fold in range(num_folds)
    )
    fold_starts = broadcast_if_small(
        blocks.aggregate(F.array(*start_exprs).alias("starts"))
    )
    fold_cases = (
        F.when(F.col("starts")[fold] <= F.col("ts"), fold)
        for fold in reversed(range(num_folds))
    )
    min_threshold_strategy = replace(strategy, threshold=min(grid.thresholds))
    return (
        entries(
            bar_series(candles),
            scores,
            min_threshold_strategy,
            following_bars(strategy.max_hold),
        )
        .where("size(following) > 0")
        .transform(lambda df: df.join(fold_starts, "symbol"))
        .with_columns(fold=F.coalesce(*fold_cases))
        .checkpointed()
    )


def select_best_settings(setups: Series, grid: Grid, strategy: Strategy) -> DataFrame:
    """Select the setting with the highest compounded equity from trades closed before each fold.

    Ties go to the lower take-profit, then the lower threshold. Compounding is order-independent, so
    one aggregation evaluates all settings without a window over their trades.
    """
    take_profits, thresholds = (
        _to_single_column_rows(values)
        for values in (grid.take_profits, grid.thresholds)
    )
    trades = _with_fills_and_pnl(
        setups.rows.select(
            "*", explode_literal_rows(take_profits, take_profit="double")
        ),
        strategy,
    )
    past_equities = (
        trades.select("*", explode_literal_rows(thresholds, threshold="double"))
        .where("prob > threshold")
        .drop("fold")
        .select("*", F.posexplode("starts").alias("fold", "fold_start"))
        .where("exit_time < fold_start")
        .groupBy(*FOLD_KEY, "fold_start", "take_profit", "threshold")
        .agg(compounded_equity().alias("past_equity"))
    )
    candidates = past_equities.withColumn(
        "best", F.max("past_equity").over(Window.partitionBy(*FOLD_KEY))
    )
    top_candidates = candidates.where(
        f"past_equity = best OR best - past_equity <= {_TIE_TOLERANCE} * abs(best)"
    )
    lowest_setting = F.min(F.struct("take_profit", "threshold", "past_equity")).alias(
        "setting"
    )
    selected_settings = top_candidates.groupBy(*FOLD_KEY, "fold_start").agg(
        lowest_setting
    )
    return selected_settings.select(*FOLD_KEY, "fold_start", "setting.*")


def fold_ledger(
    setups: Series, selected_settings: DataFrame, strategy: Strategy
) -> DataFrame:
    """Build the trade ledger for each fold's selected setting, resetting equity in every fold."""

    def build_trades(df: DataFrame) -> DataFrame:
        trades = _with_fills_and_pnl(
            df.join(selected_settings, list(FOLD_KEY)).where("prob > threshold"),
            strategy,
        )
        return trades.drop("following", "starts")

    equity_curve = with_drawdown(
        with_equity(replace(setups, keys=FOLD_KEY).transform(build_trades))
    )
    entry_cols = "take_profit", "threshold", "ts AS entry_time"
    return equity_curve.rows.selectExpr(
        *FOLD_KEY, *entry_cols, *FILL_COLUMNS, "pnl", *CURVE_COLUMNS
    )


def _to_single_column_rows(values: Sequence[float]) -> list[tuple[float]]:
    return [(value,) for value in values]


def _with_fills_and_pnl(df: DataFrame, strategy: Strategy) -> DataFrame:
    """Add the fill columns and `pnl` for each setup, using its own `take_profit`."""
    target_price = barriers.upper_barrier(F.col("take_profit"))
    stop_price = barriers.lower_barrier(strategy.stop_loss)
    barrier_hits = F.filter(
        "following", lambda bar: (bar.high >= target_price) | (bar.low <= stop_price)
    )
    exit_bar = F.coalesce(F.get(barrier_hits, 0), F.element_at("following", -1))
    hit_target = F.col("last.high") >= target_price
    hit_stop = F.col("last.low") <= stop_price
    fill_cols = {
        "exit_time": F.col("last.ts"),
        "entry_price": F.col("close"),
        "exit_price": F.when(hit_target, target_price)
        .when(hit_stop, stop_price)
        .otherwise(F.col("last.close")),
        "result": F.when(hit_target, "tp").when(hit_stop, "sl").otherwise("timeout"),
    }
    trades = df.withColumn("last", exit_bar).withColumns(fill_cols).drop("last")
    return trades.withColumn("pnl", costs.flat_fee_return(strategy.fee))
