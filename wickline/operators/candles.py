"""Filter, merge and resample candles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.clock import DAY, floor_time, months_before, period_index
from wickline.functions.validity import invalid_bar_reason, is_valid_bar
from wickline.operators.lookups import broadcast_if_small, collect_timestamp_literal
from wickline.operators.series import Series
from wickline.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES


def series_by_symbol(df: DataFrame) -> Series:
    """Build a series keyed by `symbol` and ordered by `ts`."""
    return Series.of(df, ["symbol"], ["ts"])


def bar_series(candles: DataFrame) -> Series:
    """Build a series of bars per symbol, dropping invalid and duplicate rows."""
    return series_by_symbol(candles).where(is_valid_bar()).drop_repeats()


def valid_bars(candles: DataFrame) -> DataFrame:
    """Return the distinct valid bars, for operations that do not require ordering."""
    return candles.where(is_valid_bar()).distinct()


def symbols_with_bars(candles: DataFrame) -> DataFrame:
    return candles.where(is_valid_bar()).select("symbol").distinct()


def invalid_rows(candles: DataFrame) -> DataFrame:
    """Return the rows that fail bar validation, each with its `reason`."""
    return candles.withColumn("reason", invalid_bar_reason()).where(
        "reason IS NOT NULL"
    )


def latest_bars(candles: DataFrame, count: int) -> Series:
    """Return each symbol's last `count` distinct valid bars. `recency` is 1 for the latest."""
    return series_by_symbol(candles).where(is_valid_bar()).latest(count, "recency")


def earliest_rows(candles: DataFrame, count: int) -> DataFrame:
    """Return the first `count` distinct rows by time and symbol, valid or not, numbered from 0."""
    cutoff_ts = collect_timestamp_literal(
        candles.select("ts").distinct().orderBy("ts").limit(count), F.max("ts")
    )
    candidates = (
        candles.where(F.col("ts") <= cutoff_ts).distinct().orderBy("ts", "symbol")
    )
    sorted_rows = F.sort_array(F.collect_list(F.struct("ts", "symbol", *BAR_VALUES)))
    numbered = (
        candidates.limit(count)
        .agg(sorted_rows.alias("rows"))
        .select(F.posexplode("rows"))
    )
    return numbered.selectExpr(
        "pos AS row_no", *(f"col.{name}" for name in BAR_COLUMNS)
    )


def filter_recent_months(
    candles: DataFrame, months: int, as_of: Column | None = None
) -> DataFrame:
    """Keep bars from the last `months` calendar months up to `as_of` (default: latest bar time)."""
    if as_of is None:
        as_of = collect_timestamp_literal(candles.where(is_valid_bar()), F.max("ts"))
    is_recent = F.col("ts").between(months_before("as_of", months), F.col("as_of"))
    return valid_bars(candles.withColumn("as_of", as_of).where(is_recent).drop("as_of"))


def filter_after_watermarks(
    incoming: DataFrame, stored: DataFrame, min_gap_micros: int = 1
) -> DataFrame:
    """Keep incoming rows at least `min_gap_micros` after their symbol's last stored row, if any."""
    watermarks = stored.groupBy("symbol").agg(F.unix_micros(F.max("ts")).alias("mark"))
    return (
        incoming.join(broadcast_if_small(watermarks), "symbol", "left")
        .where(f"mark IS NULL OR unix_micros(ts) >= mark + {min_gap_micros}")
        .drop("mark")
    )


def filter_to_matching_days(small_df: DataFrame, large_df: DataFrame) -> DataFrame:
    """Semi-join `large_df` to `small_df` on symbol and day, to reduce the input of a later join."""
    day = period_index("ts", DAY).alias("day")
    symbol_days = broadcast_if_small(small_df.select("symbol", day).distinct())
    return (
        large_df.select("*", day)
        .join(symbol_days, ["symbol", "day"], "left_semi")
        .drop("day")
    )


def backfill_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming bars to backfill, with `action` set to 'inserted' or 'repaired'.

    A valid stored row is never overwritten, even if the incoming bar differs. For performance,
    filter out stored rows that cannot match before calling this.
    """
    stored_validity = stored.groupBy(*BAR_KEY).agg(
        F.bool_or(is_valid_bar().eqNullSafe(True)).alias("valid")
    )
    return (
        incoming.join(stored_validity, list(BAR_KEY), "left")
        .where("valid IS NOT TRUE")
        .withColumn(
            "action", F.when(F.isnull("valid"), "inserted").otherwise("repaired")
        )
        .drop("valid")
    )


def select_bars_to_upsert(
    incoming: DataFrame, stored: DataFrame, source_priority: Sequence[str]
) -> DataFrame:
    """Return incoming bars that are new or have a higher-priority `source` than the stored bar.

    Sources are listed highest priority first. `supersedes` flags bars that replace a stored bar.
    """
    incoming_rank, stored_rank = (
        F.array_position(F.lit(list(source_priority)), F.col(name))
        for name in ("source", "held")
    )
    joined = incoming.join(
        stored.selectExpr(*BAR_KEY, "source AS held"), list(BAR_KEY), "left"
    )
    upserts = joined.where(F.isnull("held") | (incoming_rank < stored_rank))
    return upserts.withColumn("supersedes", F.col("held").isNotNull()).drop("held")


def as_partial_candles(bars: DataFrame) -> DataFrame:
    """Convert bars to the partial aggregate schema that `merge_candles` accepts and returns."""
    return bars.selectExpr(
        *BAR_COLUMNS, "ts AS first_ts", "ts AS last_ts", "1L AS bar_count"
    )


def merge_candles(partial_candles: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge partial candles by key. The results can be merged again, in any order."""
    return partial_candles.groupBy(*keys).agg(
        F.min_by("open", "first_ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last_ts").alias("close"),
        F.sum("volume").alias("volume"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("bar_count").alias("bar_count"),
    )


def resample(bars: DataFrame, timeframes: Mapping[str, int]) -> DataFrame:
    """Resample deduplicated bars to each named timeframe, with windows aligned to midnight UTC."""
    windows = [
        F.struct(
            F.lit(name).alias("timeframe"), floor_time("ts", length).alias("start")
        )
        for name, length in timeframes.items()
    ]
    exploded = as_partial_candles(bars).select("*", F.inline(F.array(*windows)))
    merged = merge_candles(exploded, "symbol", "timeframe", F.col("start").alias("ts"))
    return merged.drop("first_ts", "last_ts")


def candles_from_ticks(ticks: DataFrame, length: int) -> DataFrame:
    """Aggregate ticks (`symbol`, `ts`, `price`, `quantity`) into candles; `tick_id` breaks ties."""
    sort_key = F.struct("ts", "tick_id")
    candles = ticks.groupBy("symbol", floor_time("ts", length).alias("start")).agg(
        F.min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", sort_key).alias("close"),
        F.sum("quantity").alias("volume"),
    )
    return candles.withColumnRenamed("start", "ts")
