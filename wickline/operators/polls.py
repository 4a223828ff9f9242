"""Operators for recorded polls: arrays of recent bars fetched live about once a minute."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import kernels
from wickline.functions.clock import MINUTE, period_index
from wickline.functions.validity import first_failed_check, is_valid_bar
from wickline.operators.features import is_complete
from wickline.operators.summaries import aggregate_summary_rows
from wickline.operators.vectorized import build_output_schema, append_outputs
from wickline.schemas import BAR_KEY, BAR_VALUES, FEATURE_TYPES, FEATURES

POLL_COLUMNS = ("poll_id", "symbol", "polled_at")

# Chunk size that keeps the flattened lookback arrays small enough to fit in the CPU cache.
_POLLS_PER_STEP = 64


def _newest_entry() -> Column:
    return F.try_element_at("bars", F.lit(-1))


def _is_valid_entry(entry: Column) -> Column:
    return entry["ts"].isNotNull() & is_valid_bar(entry)


def failed_polls(polls: DataFrame) -> DataFrame:
    """Return polls that have no valid latest bar to score, with their `reason` and error text."""
    reason = first_failed_check(
        {
            "no_answer": F.col("bars").isNotNull(),
            "empty_answer": F.size("bars") > 0,
            "bad_newest_bar": _is_valid_entry(_newest_entry()),
        }
    )
    return polls.select(*POLL_COLUMNS, reason.alias("reason"), "error_text").dropna(
        subset="reason"
    )


def _compute_newest_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _POLLS_PER_STEP):
            polls = batch.slice(start, _POLLS_PER_STEP)
            entries = polls["bars"].flatten()
            lengths = polls["bars"].value_lengths().to_numpy()
            ends = np.cumsum(lengths)
            position = np.arange(len(entries)) - np.repeat(ends - lengths, lengths)
            bars = {name: entries.field(name).to_numpy() for name in BAR_VALUES}
            features = kernels.features(bars, position, serving=True)
            latest_features = {name: features[name][ends - 1] for name in FEATURES}
            yield append_outputs(polls.drop_columns("bars"), latest_features)


def deduplicated_poll_features(polls: DataFrame) -> DataFrame:
    """Return `compute_poll_features` deduplicated by poll.

    Deduplication runs last to avoid shuffling the large bar arrays.
    """
    return compute_poll_features(polls).dropDuplicates(["poll_id", "symbol"])


def compute_poll_features(polls: DataFrame) -> DataFrame:
    """Compute `ts`, `price` and serving features for each poll's latest bar from that poll alone.

    A poll is dropped if that bar is invalid or lacks a feature. Supports streaming DataFrames.
    """
    latest_bar = _newest_entry()
    slice_start = F.greatest(F.size("bars") - (kernels.SERVING_BARS - 1), F.lit(1))
    lookbacks = (
        polls.where(_is_valid_entry(latest_bar))
        .select(
            *POLL_COLUMNS,
            latest_bar["ts"].alias("ts"),
            latest_bar["close"].alias("price"),
            F.filter("bars", _is_valid_entry).alias("bars"),
        )
        .withColumn("bars", F.slice("bars", slice_start, kernels.SERVING_BARS))
    )
    schema = build_output_schema(lookbacks, lookbacks.columns[:-1], FEATURE_TYPES)
    return lookbacks.mapInArrow(_compute_newest_features, schema).where(is_complete())


def poll_health(polls: DataFrame) -> DataFrame:
    """Count failed, unfinished-bar and repeated polls, and skipped minutes, per symbol."""
    latest_ts = F.try_element_at("bars.ts", F.lit(-1))
    minute_counts = (
        polls.select(*POLL_COLUMNS, latest_ts.alias("ts"))
        .distinct()
        .withColumn("minute", period_index("ts", MINUTE))
        .groupBy("symbol", "minute")
        .agg(
            F.count("*").alias("polls"),
            F.count_if(period_index("polled_at", MINUTE) <= F.col("minute")).alias(
                "unfinished"
            ),
        )
    )
    failed_count = F.expr("sum(if(minute IS NULL, polls, 0))")
    observed_minutes = F.count("minute")
    return minute_counts.groupBy("symbol").agg(
        F.sum("polls").alias("polls"),
        failed_count.alias("failed_polls"),
        F.sum("unfinished").alias("unfinished_polls"),
        (F.sum("polls") - failed_count - observed_minutes).alias("repeated_polls"),
        F.zeroifnull(F.max("minute") - F.min("minute") + 1 - observed_minutes).alias(
            "skipped_minutes"
        ),
    )


def training_serving_skew(serving_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compute the mean and max absolute training-serving difference per symbol and feature."""
    joined_df = serving_df.alias("served").join(
        training_df.alias("trained"), list(BAR_KEY)
    )

    def summarize_feature(name: str) -> Column:
        abs_diff = F.expr(f"double(abs(served.{name} - trained.{name}))")
        return F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("pairs"),
            F.avg(abs_diff).alias("mean_abs_diff"),
            F.max(abs_diff).alias("max_abs_diff"),
        )

    return aggregate_summary_rows(joined_df, map(summarize_feature, FEATURES), "symbol")
