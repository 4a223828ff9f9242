"""Parameter sweeps that backtest many settings at once.

The expensive bar-level computation runs once and produces a small table of setups: the bars that
could trade under at least one setting. Only the setups are replicated per setting.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions import barriers, costs
from wickline.functions.literals import explode_literal_rows
from wickline.operators.labels import with_barrier_outlook
from wickline.operators.ledger import is_ruin
from wickline.operators.lookups import broadcast_if_small
from wickline.operators.metrics import METRICS, fill_missing_metrics, ledger_metrics
from wickline.operators.runs import is_plain
from wickline.operators.series import Series
from wickline.operators.signals import entries
from wickline.settings import (
    LEVERAGED_MODE,
    PLAIN_MODE,
    Grid,
    Sizing,
    Slippage,
    Strategy,
)
from wickline.sources.folders import checkpoint

SETTING_COLUMNS = ("take_profit", "threshold", "mode", "leverage")

# Bucket size used when joining a symbol's recorded settings to its setups.
_SETTINGS_PER_BUCKET = 32


def select_trade_setups(
    bars: Series, scores: DataFrame, strategy: Strategy, threshold: float
) -> Series:
    """Return bars tradable at `threshold` or higher, with their scores and barrier look-ahead."""
    setups = entries(
        bars,
        scores,
        replace(strategy, threshold=threshold),
        with_barrier_outlook(strategy),
    )
    return setups.where("fallback_price IS NOT NULL")


def _compute_setting_metrics(setups: Series, fee: float) -> DataFrame:
    """Compute metrics for setups that include `SETTING_COLUMNS` and `capital_fraction`."""
    leveraged_pnl = costs.leveraged_return(fee, costs.exposure())
    pnl = F.when(is_plain(), costs.flat_fee_return(fee)).otherwise(leveraged_pnl)
    trades = (
        setups.where("prob > threshold")
        .with_columns(
            entry_price=F.col("close"),
            exit_price=barriers.lookahead_exit_price(F.col("take_profit")),
        )
        .with_columns(pnl=pnl)
        .with_columns(ruined=~is_plain() & is_ruin())
        .keep("pnl", "ruined")
    )
    return ledger_metrics(trades, stop_after=F.col("ruined"))


def _explode_grid_settings(grid: Grid) -> Column:
    modes = [(PLAIN_MODE, 1.0), (LEVERAGED_MODE, grid.leverage)]
    settings = product(grid.take_profits, grid.thresholds, modes)
    return explode_literal_rows(
        [
            (index, take_profit, threshold, *mode)
            for index, (take_profit, threshold, mode) in enumerate(settings)
        ],
        setting="int",
        take_profit="double",
        threshold="double",
        mode="string",
        leverage="double",
    )


def compute_grid_metrics(
    setups: Series, symbols: DataFrame, grid: Grid, fee: float
) -> DataFrame:
    """Compute metrics for every symbol and grid setting, including those with no trades.

    A setup with a `scored_for` column is traded only under that take-profit.
    """
    settings = _explode_grid_settings(grid)
    expanded_setups = setups.expand(settings, "setting").with_columns(
        capital_fraction=F.lit(1.0)
    )
    if "scored_for" in setups.columns:
        expanded_setups = expanded_setups.where("scored_for = take_profit")
    expected = symbols.select("symbol", settings)
    return fill_missing_metrics(
        expected, _compute_setting_metrics(expanded_setups, fee), expanded_setups.keys
    ).drop("setting")


def best_settings(results: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` settings by final equity per symbol and mode, among those with trades.

    Equity is compared to nine significant digits so floating-point error cannot break a tie.
    """
    equity_desc = F.format_string("%.8e", "final_equity").cast("double").desc()
    window = Window.partitionBy("symbol", "mode").orderBy(
        equity_desc, "take_profit", "threshold"
    )
    ranked_df = results.where("total_trades > 0").withColumn(
        "place", F.row_number().over(window)
    )
    return ranked_df.where(F.col("place") <= top_n)


def compute_rerun_metrics(setups: Series, runs: DataFrame, fee: float) -> DataFrame:
    """Compute metrics for each validated run on its symbol's setups, once per distinct setting.

    Bucketing spreads a symbol with many settings across tasks. Each bucket holds adjacent
    thresholds, so a setup is joined only to the buckets in which it can trade.
    """
    sizing_cols = {
        name: F.when(is_plain(), 1.0).otherwise(F.col(name))
        for name in ("leverage", "capital_fraction")
    }
    setting_keys = ["symbol", *SETTING_COLUMNS, "capital_fraction"]
    runs = runs.withColumns(sizing_cols).select("run_id", *setting_keys)
    settings = runs.groupBy(*setting_keys).agg(F.min("run_id").alias("setting"))
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy("threshold", "setting")
    )
    bucketed_settings = checkpoint(
        settings.withColumn("bucket", F.ceil(rank / _SETTINGS_PER_BUCKET))
    )
    min_thresholds = bucketed_settings.groupBy("symbol", "bucket").agg(
        F.min("threshold").alias("lowest")
    )
    buckets = broadcast_if_small(min_thresholds)

    def join_settings(df: DataFrame) -> DataFrame:
        bucketed_setups = (
            df.join(buckets, "symbol").where("prob > lowest").drop("lowest")
        )
        return bucketed_setups.join(bucketed_settings, ["symbol", "bucket"])

    expanded_setups = replace(setups, keys=("symbol", "setting")).transform(
        join_settings
    )
    results = fill_missing_metrics(
        settings, _compute_setting_metrics(expanded_setups, fee), expanded_setups.keys
    )
    return runs.join(results, setting_keys).select("run_id", "symbol", "mode", *METRICS)


def compute_cost_model_metrics(
    trades: Series, fee: float, slippage: Slippage
) -> DataFrame:
    """Compute each ledger's metrics under the flat-fee, notional-fee and slippage cost models."""
    cost_models = {
        "flat": costs.flat_fee_return(fee),
        "notional": costs.leveraged_return(fee, 1.0),
        "slippage": costs.returns_after_slippage(slippage)["pnl"],
    }
    variants = [
        F.struct(F.lit(name).alias("cost_model"), pnl.alias("pnl"))
        for name, pnl in cost_models.items()
    ]
    trade_prices = trades.keep("entry_price", "exit_price")
    return ledger_metrics(
        trade_prices.expand(F.inline(F.array(*variants)), "cost_model")
    )


def compute_sizing_metrics(
    trades: Series, sizings: Sequence[Sizing], fee: float
) -> DataFrame:
    """Compute final capital, maximum drawdown and ruin for each ledger and position sizing."""
    settings = explode_literal_rows(
        [(index, *vars(sizing).values()) for index, sizing in enumerate(sizings)],
        setting="int",
        **dict.fromkeys(vars(Sizing()), "double"),
    )
    sized_trades = trades.keep("entry_price", "exit_price").expand(settings, "setting")
    sized_trades = sized_trades.with_columns(
        pnl=costs.leveraged_return(fee, costs.exposure())
    )
    sizing_cols = [F.any_value(name).alias(name) for name in vars(Sizing())]
    is_ruined = F.bool_or(is_ruin()).alias("ruined")
    return ledger_metrics(
        sized_trades, *sizing_cols, is_ruined, stop_after=is_ruin()
    ).selectExpr(
        *trades.keys,
        "leverage",
        "capital_fraction",
        "total_trades",
        "initial_capital * final_equity AS final_capital",
        "max_drawdown",
        "ruined",
    )
