"""Size-bounded helpers for collecting and broadcasting small results."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.clock import DAY, period_index, period_start
from wickline.sources.folders import checkpoint

BROADCAST_ROWS = 500_000
LISTED_KEYS = 10


def try_broadcast(rows: DataFrame) -> DataFrame | None:
    """Return a broadcast copy of a key table, or None if it exceeds `BROADCAST_ROWS` rows."""
    arrow_table = rows.limit(BROADCAST_ROWS + 1).toArrow()
    if arrow_table.num_rows > BROADCAST_ROWS:
        return None
    if not arrow_table.num_rows:
        return rows.limit(0)
    return F.broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a key table for use in a join, and broadcast it if it is small.

    A large table is joined through a plain shuffle, the plan shape that lets adaptive query
    execution split skewed partitions on the other side.
    """
    checkpointed_df = checkpoint(rows)
    return broadcast_by_count(checkpointed_df, checkpointed_df.count())


def broadcast_by_count(keys: DataFrame, count: int) -> DataFrame:
    """Broadcast `keys` if the precomputed row count is at most `BROADCAST_ROWS`."""
    return F.broadcast(keys) if count <= BROADCAST_ROWS else keys


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that match the keys from `try_broadcast` and those that do not.

    A short, single-column key list becomes an IN filter, so the Parquet scan can skip row groups.
    """
    key_rows = keys.take(LISTED_KEYS + 1)
    if len(keys.columns) == 1 and len(key_rows) <= LISTED_KEYS:
        is_match = F.col(keys.columns[0]).isin([key for (key,) in key_rows])
        return rows.where(is_match), rows.where(~is_match)
    matched_df, unmatched_df = (
        rows.join(keys, keys.columns, how) for how in ("left_semi", "left_anti")
    )
    return matched_df.select(rows.columns), unmatched_df.select(rows.columns)


def collect_timestamp_literal(rows: DataFrame, aggregate: Column) -> Column:
    """Collect a timestamp aggregate as a literal to enable Parquet predicate pushdown."""
    micros = rows.agg(F.unix_micros(aggregate)).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def build_date_filter(rows: DataFrame, time_column: str = "ts") -> Column:
    """Build a filter on the UTC days in `rows` that can be pushed down to the Parquet scan.

    Up to `LISTED_KEYS` days are matched individually, so a late-arriving row adds only one day.
    Beyond that, the filter is a single range.
    """
    days = rows.select(period_index(time_column, DAY).alias("day")).dropna().distinct()
    day_ranges = [(day, day) for (day,) in days.take(LISTED_KEYS + 1)]
    if len(day_ranges) > LISTED_KEYS:
        day_ranges = [days.agg(F.min("day"), F.max("day")).first()]

    def is_in_range(first_day: int, last_day: int) -> Column:
        start, end = (
            period_start(F.lit(day), DAY) for day in (first_day, last_day + 1)
        )
        return (F.col(time_column) >= start) & (F.col(time_column) < end)

    return reduce(
        operator.or_,
        (is_in_range(*day_range) for day_range in day_ranges),
        F.lit(False),
    )
