"""Compute the rows to upsert into stored tables from a deduplicated micro-batch."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.clock import MINUTE, floor_time, period_index, utc_date
from wickline.operators.candles import as_partial_candles, merge_candles
from wickline.operators.coverage import gap_between
from wickline.operators.lookups import broadcast_by_count
from wickline.operators.series import Series, running_max
from wickline.schemas import ARRIVAL_ORDER, BAR_KEY, TABLE_SCHEMAS
from wickline.sources.folders import checkpoint
from wickline.sources.plain_tables import RevisionTable

WINDOW_COLUMNS = {
    **TABLE_SCHEMAS["candles"],
    "bar_count": "bigint",
    "first_ts": "timestamp",
    "last_ts": "timestamp",
}
GAP_COLUMNS = {
    "symbol": "string",
    "gap_start": "timestamp",
    "gap_end": "timestamp",
    "missing": "bigint",
    "detected_at": "timestamp",
    "filled": "bigint",
}
GAP_KEY = ("symbol", "gap_start")
WATERMARK_COLUMNS = {"symbol": "string", "mark": "timestamp"}
RUN_TOTAL_COLUMNS = {
    **dict.fromkeys(("run_id", "total_trades", "wins"), "bigint"),
    **dict.fromkeys(("gains", "losses", "final_equity"), "double"),
    "last_entry_time": "timestamp",
}


def merge_windows(
    bars_df: DataFrame, windows_table: RevisionTable, length: int
) -> DataFrame:
    """Aggregate bars into time windows and merge them with the stored rows for those windows."""
    new_df = as_partial_candles(bars_df).withColumn("ts", floor_time("ts", length))
    existing_df = windows_table.current(
        windows_table.matching(new_df.select(*BAR_KEY))
    ).drop("revision")
    return merge_candles(existing_df.unionByName(new_df), *BAR_KEY)


def merge_run_totals(trades_df: DataFrame, previous_totals_df: DataFrame) -> DataFrame:
    """Merge new trades into the previous cumulative totals of the affected runs."""
    increments_df = trades_df.selectExpr(
        "run_id",
        "1L",
        "bigint(pnl > 0)",
        "greatest(pnl, 0)",
        "greatest(-pnl, 0)",
        "1 + pnl",
        "entry_time",
    ).toDF(*RUN_TOTAL_COLUMNS)
    equity = F.when(F.expr("bool_or(final_equity = 0)"), 0.0).otherwise(
        F.product("final_equity")
    )
    sums = (
        F.sum(name).alias(name) for name in ("total_trades", "wins", "gains", "losses")
    )
    grouped_by_run = previous_totals_df.unionByName(increments_df).groupBy("run_id")
    last_entry_time = F.max("last_entry_time").alias("last_entry_time")
    return grouped_by_run.agg(*sums, equity.alias("final_equity"), last_entry_time)


def compute_run_metrics(totals_df: DataFrame) -> DataFrame:
    return totals_df.select(
        "run_id",
        "total_trades",
        F.expr("wins / total_trades").alias("win_rate"),
        F.coalesce(F.try_divide("gains", "losses"), F.lit(math.inf)).alias(
            "profit_factor"
        ),
        F.expr("(gains - losses) / total_trades").alias("expectancy"),
        "final_equity",
        "last_entry_time",
    )


def get_latest_watermarks(watermarks_df: DataFrame) -> DataFrame:
    """Return the watermark (latest minute seen) for each symbol."""
    return watermarks_df.groupBy("symbol").agg(F.max("mark").alias("mark"))


def compute_gap_updates(
    minutes_df: DataFrame, watermarks_df: DataFrame, gaps_table: RevisionTable
) -> DataFrame:
    """Return gaps detected in the new minutes, plus stored gaps that they partly or fully fill."""
    arrivals_df = (
        Series.of(minutes_df, ["symbol"], ARRIVAL_ORDER)
        .preceding(latest=running_max("ts"))
        .rows
    )
    watermark_idx = period_index("greatest(latest, mark)", MINUTE)
    minute_idx = period_index("ts", MINUTE)
    out_of_sequence_df = checkpoint(
        arrivals_df.join(watermarks_df, "symbol", "left").where(
            minute_idx != watermark_idx + 1
        )
    )
    new_gaps_df = out_of_sequence_df.where(minute_idx > watermark_idx).select(
        "symbol",
        *gap_between(watermark_idx, minute_idx),
        F.col("received_at").alias("detected_at"),
        F.lit(0).cast("bigint").alias("filled"),
    )
    late_df = out_of_sequence_df.where(minute_idx < watermark_idx).select(*BAR_KEY)
    # Gaps are partitioned by end date, so partitions before the earliest late minute cannot match.
    min_late_date, late_count = late_df.agg(
        F.min(utc_date("ts")).cast("string"), F.count("*")
    ).first()
    symbols_df = broadcast_by_count(late_df.select("symbol"), late_count)
    partitions = (
        [day for day in gaps_table.parts() if day >= min_late_date]
        if min_late_date
        else []
    )
    candidate_gaps_df = gaps_table.current(
        gaps_table.read(partitions).join(symbols_df, "symbol", "left_semi")
    ).drop("revision")
    return _count_late_minutes(
        late_df, new_gaps_df, candidate_gaps_df.where("filled < missing")
    )


def _count_late_minutes(
    late_df: DataFrame, new_gaps_df: DataFrame, unfilled_gaps_df: DataFrame
) -> DataFrame:
    """Count each new late minute as filling the latest gap starting at or before it, if any."""
    gap_struct = F.struct(*(name for name in GAP_COLUMNS if name != "symbol")).alias(
        "gap"
    )
    gap_starts_df = unfilled_gaps_df.unionByName(new_gaps_df).select(
        "symbol", F.col("gap_start").alias("ts"), F.lit(0).alias("arrived"), gap_struct
    )
    events_df = gap_starts_df.unionByName(
        late_df.withColumn("arrived", F.lit(1)), allowMissingColumns=True
    )
    events_with_gap = Series.of(events_df, ["symbol"], ["ts", "arrived"]).preceding(
        within=running_max("gap")
    )
    matched_df = events_with_gap.rows.where("arrived = 1 AND within IS NOT NULL")
    return (
        matched_df.selectExpr("symbol", "within AS gap", "arrived")
        .unionByName(
            new_gaps_df.select("symbol", gap_struct, F.lit(0).alias("arrived"))
        )
        .groupBy("symbol", "gap")
        .agg(F.sum("arrived").alias("arrived"))
        .select("symbol", "gap.*", "arrived")
        .withColumn("filled", F.expr("filled + arrived"))
    )
