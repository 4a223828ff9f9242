"""Risk metrics not captured by ledger totals: drawdown periods and concurrent trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.clock import MINUTE
from wickline.operators.series import Series, previous, running_sum
from wickline.sources.folders import checkpoint

# A drawdown this close to 0 is rounding noise.
_UNDERWATER_THRESHOLD = -1e-9


def underwater_episodes(equity_curve: Series) -> DataFrame:
    """Find each maximal sequence of trades below a positive peak, numbered from 1 per ledger.

    Trades are grouped by the count of preceding trades that are not in drawdown (gaps and islands).
    This puts an episode and its recovery trade in the same group.
    """
    is_underwater = (F.col("peak") > 0) & (F.col("drawdown") < _UNDERWATER_THRESHOLD)
    underwater_ts = F.when(is_underwater, F.col("entry_time"))
    islands = equity_curve.preceding(stretch=running_sum((~is_underwater).cast("int")))
    island_stats = islands.rows.groupBy(*equity_curve.keys, "stretch").agg(
        F.min(underwater_ts).alias("start_time"),
        F.max(underwater_ts).alias("end_time"),
        F.max(F.when(~is_underwater, F.col("entry_time"))).alias("recovery_time"),
        F.count(underwater_ts).alias("trade_count"),
        F.min(F.when(is_underwater, F.col("drawdown"))).alias("depth"),
    )
    episodes = checkpoint(island_stats.where("trade_count > 0"))
    numbered = Series.of(
        episodes, equity_curve.keys, ["start_time", "stretch"]
    ).numbered("number", "total")
    metric_cols = episodes.drop(*equity_curve.keys, "stretch").columns
    return numbered.rows.selectExpr(
        *equity_curve.keys, "number + 1 AS episode_no", *metric_cols
    )


def concurrent_trades(trade_log: DataFrame) -> DataFrame:
    """Compute peak concurrent trades, overlapping trade count and time in the market per run.

    A sweep line over entries and exits, with exits first on ties, avoids a self-join. A trade has
    no overlap if and only if its exit directly follows its entry and leaves no trades open.
    """
    events = trade_log.where("exit_time > entry_time").selectExpr(
        "run_id", "trade_id", "stack(2, entry_time, 1, exit_time, -1) AS (ts, change)"
    )
    event_series = (
        Series.of(events, ["run_id"], ["ts", "change", "trade_id"])
        .drop_repeats()
        .preceding(
            were_open=running_sum("change"),
            last_ts=previous("ts"),
            last_change=previous("change"),
        )
    )
    non_overlapping_trades = F.expr(
        "count_if(change = -1 AND last_change = 1 AND were_open = 1)"
    )
    exposure_micros = F.expr(
        "sum(if(were_open > 0, unix_micros(ts) - unix_micros(last_ts), 0))"
    )
    total_trades = F.expr("count_if(change = 1)")
    peak_event = F.expr("min(struct(-(were_open + change) AS fewer, ts))")
    return event_series.aggregate(
        total_trades.alias("total_trades"),
        (-peak_event["fewer"]).alias("max_open"),
        peak_event["ts"].alias("max_open_at"),
        (total_trades - non_overlapping_trades).alias("overlapping_trades"),
        (exposure_micros / MINUTE).alias("exposed_minutes"),
    )
