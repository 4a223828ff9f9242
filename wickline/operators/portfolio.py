"""An equal-weight portfolio of all symbols, with no rebalancing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.clock import DAY, period_index
from wickline.functions.validity import is_valid_bar
from wickline.operators.ledger import with_drawdown
from wickline.operators.metrics import compounded_equity
from wickline.operators.series import Series, running_sum
from wickline.sources.folders import checkpoint

_EQUITY_COLUMNS = {"equity": "traded", "hold_equity": "held"}


def daily_portfolio(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute closed trades and mean strategy and buy-and-hold equity per UTC date with a bar.

    A symbol's equity is 1 before its first bar and stays constant after its last. Daily rows are
    forward-filled only within its active date range; its final value then joins a running total.
    Equity is only added, never subtracted, so one extreme price cannot cause precision loss on
    later days.
    """
    symbol_equity = _daily_symbol_equity(candles, trades)
    filled_df = symbol_equity.withColumn(
        "each", F.explode(F.sequence("day", F.coalesce("last_day", "day")))
    )
    has_bar = F.col("each") == F.col("day")
    is_final_day = F.isnull("last_day")
    daily_totals = checkpoint(
        filled_df.groupBy("each").agg(
            F.count("*").alias("alive"),
            F.count_if(is_final_day).alias("ending"),
            F.sum(F.when(has_bar, F.col("closed"))).alias("closed_trades"),
            *(F.sum(name).alias(name) for name in _EQUITY_COLUMNS.values()),
            *(
                F.sum(F.when(is_final_day, F.col(name))).alias(f"last_{name}")
                for name in _EQUITY_COLUMNS.values()
            ),
        )
    ).dropna(subset="closed_trades")
    symbol_count = daily_totals.agg(F.sum("ending")).first()[0] or 1
    portfolio_df = daily_totals.withColumn("portfolio", F.lit("all"))
    daily_series = Series.of(
        portfolio_df, ["portfolio"], ["each"], span=F.expr("each div 4096")
    )
    ended_equity = {
        f"left_{name}": running_sum(f"last_{name}") for name in _EQUITY_COLUMNS.values()
    }
    not_started_count = symbol_count - F.col("alive") - F.col("ended")

    def average_equity(name: str) -> Column:
        return (F.col(name) + F.col(f"left_{name}") + not_started_count) / symbol_count

    running_totals = daily_series.preceding(ended=running_sum("ending"), **ended_equity)
    curve = with_drawdown(
        running_totals.with_columns(
            **{alias: average_equity(name) for alias, name in _EQUITY_COLUMNS.items()}
        )
    )
    trade_date = F.date_from_unix_date(F.col("each").cast("int")).alias("trade_date")
    return curve.rows.select(
        trade_date, "closed_trades", "equity", "drawdown", "hold_equity"
    )


def _daily_symbol_equity(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute each symbol's closing strategy and buy-and-hold equity for each day with a bar.

    `last_day` is the last day on which those values apply, or null on the symbol's final day.
    """
    prices = (
        candles.where(is_valid_bar())
        .groupBy("symbol", period_index("ts", DAY).alias("day"))
        .agg(
            F.min_by("close", "ts").alias("opening"),
            F.max_by("close", "ts").alias("closing"),
        )
    )
    exits = trades.groupBy("symbol", period_index("exit_time", DAY).alias("day")).agg(
        F.count("*").alias("closed"), compounded_equity().alias("growth")
    )
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    return prices.join(exits, ["symbol", "day"], "left").select(
        "day",
        (F.lead("day").over(symbol_window) - 1).alias("last_day"),
        F.zeroifnull("closed").alias("closed"),
        F.product(F.coalesce("growth", F.lit(1.0))).over(symbol_window).alias("traded"),
        (F.col("closing") / F.first("opening").over(symbol_window)).alias("held"),
    )
