"""Validate and build the run records that store backtest options."""

import json
from dataclasses import astuple
from datetime import UTC, datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.literals import explode_literal_rows
from wickline.functions.validity import first_failed_check, is_finite, is_positive
from wickline.settings import LEVERAGED_MODE, PLAIN_MODE, Sizing, Strategy
from wickline.sources.folders import checkpoint

OPTION_DEFAULTS = {
    "take_profit": Strategy.take_profit,
    "threshold": Strategy.threshold,
    **vars(Sizing()),
}

# Existing IDs at or above this are ignored, so one huge ID cannot make new IDs overflow.
_ID_CEILING = 1 << 62


def validate_runs(runs: DataFrame) -> DataFrame:
    """Fill missing options with defaults and add `valid` and `problem` (the first failed check)."""
    failed_check = first_failed_check(
        {
            "leverage": is_positive(F.col("leverage")),
            "initial_capital": is_positive(F.col("initial_capital")),
            "capital_fraction": F.expr(
                "capital_fraction > 0 AND capital_fraction <= 1"
            ),
            "take_profit": is_finite(F.col("take_profit")),
            "threshold": is_finite(F.col("threshold")),
        }
    )
    filled_options = {
        name: F.coalesce(name, F.lit(value)) for name, value in OPTION_DEFAULTS.items()
    }
    return runs.withColumns(filled_options).withColumns(
        {"valid": failed_check.isNull(), "problem": failed_check}
    )


def valid_sizings(runs: DataFrame) -> DataFrame:
    """Return the sizing options of runs with valid sizing, even if other options are invalid."""
    sizing_cols = list(vars(Sizing()))
    has_valid_sizing = F.col("valid") | ~F.col("problem").isin(sizing_cols)
    return validate_runs(runs).where(has_valid_sizing).select("run_id", *sizing_cols)


def is_plain() -> Column:
    return F.col("mode") == PLAIN_MODE


def default_leverage_for_mode() -> Column:
    """Return the default leverage for a run when only its mode is known."""
    return F.when(is_plain(), 1.0).otherwise(Sizing.leverage)


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run per symbol, breaking ties by plain mode first, then highest ID."""
    sort_key = F.struct("written_at", is_plain().alias("plain"), "run_id", "mode")
    latest = runs.groupBy("symbol").agg(F.max(sort_key).alias("run"))
    return latest.select("symbol", "run.run_id", "run.mode", "run.written_at")


def run_notes(symbols: DataFrame, trades: DataFrame, strategy: Strategy) -> DataFrame:
    """Build a JSON `note` per symbol with a fill checksum and the options that have no run column.

    The checksum distinguishes runs on different scores or candles whenever their trades differ.
    """
    fill_hash = F.xxhash64("entry_time", "exit_time", "entry_price", "exit_price")
    checksums = trades.groupBy("symbol").agg(F.hex(F.bit_xor(fill_hash)).alias("fills"))
    options = vars(strategy).items()
    extra_options = (
        F.lit(value).alias(name)
        for name, value in options
        if name not in OPTION_DEFAULTS
    )
    note = F.to_json(F.struct(*extra_options, "fills")).alias("note")
    return symbols.join(checksums, "symbol", "left").select("symbol", note)


def build_run_pairs(
    symbols: DataFrame, strategy: Strategy, sizing: Sizing, written_at: datetime
) -> DataFrame:
    """Build a plain run per symbol and a leveraged run one second later, both without IDs."""
    base_time = written_at.replace(tzinfo=written_at.tzinfo or UTC)
    strategy_options = strategy.take_profit, strategy.threshold
    rows = [
        (PLAIN_MODE, base_time.isoformat(), *strategy_options, None, None, None),
        (
            LEVERAGED_MODE,
            (base_time + timedelta(seconds=1)).isoformat(),
            *strategy_options,
            *astuple(sizing),
        ),
    ]
    option_types = dict.fromkeys(OPTION_DEFAULTS, "double")
    return symbols.select(
        "*",
        explode_literal_rows(
            rows, mode="string", written_at="timestamp", **option_types
        ),
    )


def options_join_condition(
    new_runs: DataFrame, existing_runs: DataFrame
) -> list[Column]:
    """Return the null-safe join condition matching new runs (without IDs) to existing runs."""
    return [new_runs[name].eqNullSafe(existing_runs[name]) for name in new_runs.columns]


def assign_new_ids(df: DataFrame, id_col: str, existing_df: DataFrame) -> DataFrame:
    """Assign consecutive IDs that continue from those in the `id_col` column of `existing_df`.

    Checkpointing fixes each row's partition and position, so task retries assign the same IDs.
    """
    max_id = (
        existing_df.where(F.col(id_col) < _ID_CEILING).agg(F.max(id_col)).first()[0]
        or 0
    )
    partitioned_df = checkpoint(df).withColumn("part", F.spark_partition_id())
    partition_sizes = dict(partitioned_df.groupBy("part").count().collect())
    row_counts = (
        partition_sizes.get(part, 0) for part in range(max(partition_sizes, default=0))
    )
    start_ids_json = json.dumps(list(accumulate(row_counts, initial=max_id + 1)))
    row_offset = F.monotonically_increasing_id() % (1 << 33)
    new_id = (
        F.from_json(F.lit(start_ids_json), "array<bigint>")[F.col("part")] + row_offset
    )
    return partitioned_df.withColumn(id_col, new_id).drop("part")
