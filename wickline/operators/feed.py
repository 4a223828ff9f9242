"""Process recorded live candle feed messages, where bars may be late, duplicated or corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.validity import is_valid_bar
from wickline.operators.lookups import broadcast_if_small
from wickline.schemas import ARRIVAL_ORDER, BAR_COLUMNS, BAR_KEY, BAR_VALUES


def first_arrivals(messages: DataFrame, *columns: str) -> DataFrame:
    """Return the arrival fields and given columns of the first message per symbol and `ts`."""
    first_message = F.min(F.struct(*ARRIVAL_ORDER, *columns)).alias("first")
    return messages.groupBy(*BAR_KEY).agg(first_message).select(*BAR_KEY, "first.*")


def bars_with_copy_counts(feed: DataFrame) -> DataFrame:
    """Return the first received version of each bar, with message and distinct version counts."""
    versions = (
        feed.where(is_valid_bar())
        .distinct()
        .groupBy(*BAR_COLUMNS)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival"),
            F.count("*").alias("messages"),
        )
    )
    bars = versions.groupBy(*BAR_KEY).agg(
        F.min(F.struct("arrival", *BAR_VALUES)).alias("first"),
        F.sum("messages").alias("messages"),
        F.count("*").alias("versions"),
    )
    value_cols = (f"first.{name}" for name in BAR_VALUES)
    return bars.select(
        *BAR_KEY, *value_cols, "first.arrival.msg_id", "messages", "versions"
    )


def find_feed_mismatches(feed: DataFrame, candles: DataFrame) -> DataFrame:
    """Return bars that differ between feed and archive in each symbol's overlapping time range."""
    messages, archive = feed.where(is_valid_bar()), candles.where(is_valid_bar())

    def get_time_range(df: DataFrame, side: str) -> DataFrame:
        bounds = F.min("ts").alias(f"{side}_start"), F.max("ts").alias(f"{side}_end")
        return df.groupBy("symbol").agg(*bounds)

    time_ranges = broadcast_if_small(
        get_time_range(messages, "feed").join(
            get_time_range(archive, "archive"), "symbol"
        )
    )
    in_overlap = "ts BETWEEN greatest(feed_start, archive_start) AND least(feed_end, archive_end)"
    messages, archive = (
        df.join(time_ranges, "symbol").where(in_overlap) for df in (messages, archive)
    )
    values = F.struct(*BAR_VALUES)
    feed_bars = first_arrivals(messages, *BAR_VALUES).select(
        *BAR_KEY, values.alias("feed")
    )
    archive_bars = (
        archive.select(*BAR_COLUMNS)
        .distinct()
        .select(*BAR_KEY, values.alias("archive"))
    )
    status = (
        F.when(F.isnull("archive"), "feed_only")
        .when(F.isnull("feed"), "archive_only")
        .otherwise("differs")
    )
    output_cols = [
        F.col(f"{side}.{field}").alias(f"{side}_{field}")
        for side in ("feed", "archive")
        for field in ("close", "volume")
    ]
    return (
        feed_bars.join(archive_bars, list(BAR_KEY), "full")
        .where("feed IS DISTINCT FROM archive")
        .select(*BAR_KEY, status.alias("status"), *output_cols)
    )
