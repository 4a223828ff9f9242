"""Performance metrics for trade ledgers."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.clock import utc_date
from wickline.functions.validity import is_finite
from wickline.operators.ledger import has_finite_pnl, with_drawdown, with_equity
from wickline.operators.series import Series

# The six core metrics, with their defaults for an empty ledger.
EMPTY_LEDGER_METRICS = {
    "total_trades": 0,
    "win_rate": 0.0,
    "profit_factor": 0.0,
    "expectancy": 0.0,
    "final_equity": 1.0,
    "max_drawdown": 0.0,
}
METRICS = tuple(EMPTY_LEDGER_METRICS)

# Decimal places for display only. Stored metrics are never rounded.
_DISPLAY_DECIMALS = {
    "win_rate": 3,
    "profit_factor": 2,
    "expectancy": 5,
    "final_equity": 4,
    "max_drawdown": 4,
    "precision": 4,
    "recall": 4,
}

_NO_TRAILING_ZEROS = "0." + "#" * 24


def trade_statistics() -> list[Column]:
    """Return trade count, win rate, profit factor (infinite with no losses) and mean `pnl`."""
    gains = F.expr("sum(greatest(pnl, 0))")
    losses = F.expr("-sum(least(pnl, 0))")
    return [
        F.count("*").alias("total_trades"),
        F.expr("count_if(pnl > 0) / count(*)").alias("win_rate"),
        F.coalesce(F.try_divide(gains, losses), F.lit(math.inf)).alias("profit_factor"),
        F.avg("pnl").alias("expectancy"),
    ]


def compounded_equity() -> Column:
    """Return the product of 1 + `pnl`, or 0 after a total loss even if other factors overflow."""
    return F.when(F.expr("bool_or(pnl = -1)"), 0.0).otherwise(
        F.product(1 + F.col("pnl"))
    )


def _metric_aggregates(final_equity: Column) -> list[Column]:
    return [
        *trade_statistics(),
        final_equity.alias("final_equity"),
        F.min("drawdown").alias("max_drawdown"),
    ]


def _last_by(order_by: Sequence[str], column: str) -> Column:
    return F.max_by(column, F.struct(*order_by) if len(order_by) > 1 else order_by[0])


def ledger_metrics(
    trades: Series, *extra_aggs: Column, stop_after: Column | None = None
) -> DataFrame:
    """Compute the core metrics and any extra aggregates for each series of trades with a `pnl`.

    `equity` and `drawdown` are derived only if the ledger lacks them.
    """
    if "equity" in trades.columns:
        final_equity = _last_by(trades.order, "equity")
    else:
        trades = with_equity(trades, stop_after)
        final_equity = compounded_equity()
    if "drawdown" not in trades.columns:
        trades = with_drawdown(trades)
    return trades.aggregate(*_metric_aggregates(final_equity), *extra_aggs)


def curve_metrics(
    ledger: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the core metrics of a stored ledger that has `drawdown`, so no window is needed."""
    return ledger.groupBy(*keys).agg(
        *_metric_aggregates(compounded_equity()), *extra_aggs
    )


def fill_missing_metrics(
    expected_df: DataFrame, metrics_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join metrics onto the expected rows, using empty-ledger defaults for unmatched rows."""
    is_missing = F.isnull("total_trades")
    filled_columns = {
        name: F.when(is_missing, value).otherwise(F.col(name))
        for name, value in EMPTY_LEDGER_METRICS.items()
    }
    return expected_df.join(metrics_df, list(keys), "left").withColumns(filled_columns)


def round_for_display(df: DataFrame) -> DataFrame:
    """Round any metric columns in `df` to their display precision."""
    metric_names = (name for name in df.columns if name in _DISPLAY_DECIMALS)
    return df.withColumns(
        {name: F.bround(name, _DISPLAY_DECIMALS[name]) for name in metric_names}
    )


def backtest_report(
    trades: Series, expected_df: DataFrame, leverage_hint: Column
) -> DataFrame:
    """Return the core metrics and leverage of each expected ledger, leveraged or not.

    `leverage_used` is the trades' single finite leverage, or `leverage_hint` if they have none. If
    they have several, it is null and `leverage_label` lists them, e.g. 'mixed(2.5x,3x)'.
    """
    leverage = (
        F.col("leverage") if "leverage" in trades.columns else F.lit(None)
    ) + 0.0
    distinct_leverages = F.sort_array(
        F.collect_set(F.when(is_finite(leverage), leverage))
    )
    metrics_df = ledger_metrics(trades, distinct_leverages.alias("leverages"))
    count = F.zeroifnull(F.array_size("leverages"))
    formatted = F.expr(
        f"transform(leverages, each -> format_number(each, '{_NO_TRAILING_ZEROS}'))"
    )
    label = F.format_string("mixed(%sx)", F.array_join(formatted, "x,"))
    summary = {
        "leverage_used": F.when(count == 0, leverage_hint).when(
            count == 1, F.get("leverages", 0)
        ),
        "leverage_label": F.when(count > 1, label),
    }
    return (
        fill_missing_metrics(expected_df, metrics_df, trades.keys)
        .withColumns(summary)
        .drop("leverages")
    )


def daily_results(trade_log: DataFrame) -> DataFrame:
    """Compute counts by exit type, wins, return and closing equity per run and UTC entry date.

    Products are order-independent, so the only window runs over daily aggregates, not trades.
    """
    exit_types = {"tp_trades": "tp", "sl_trades": "sl", "timeouts": "timeout"}
    trades = trade_log.where(has_finite_pnl()).withColumn(
        "trade_date", utc_date("entry_time")
    )
    daily_df = (
        trades.select("trade_id", "run_id", "trade_date", "result", "pnl")
        .distinct()
        .groupBy("run_id", "trade_date")
        .agg(
            F.count("*").alias("total_trades"),
            F.expr("count_if(pnl > 0)").alias("wins"),
            *(
                F.count_if(F.col("result") == kind).alias(name)
                for name, kind in exit_types.items()
            ),
            compounded_equity().alias("growth"),
        )
    )
    run_window = Window.partitionBy("run_id").orderBy("trade_date")
    closing_columns = {
        "day_return": F.col("growth") - 1,
        "equity": F.product("growth").over(run_window),
    }
    return daily_df.withColumns(closing_columns).drop("growth")
