"""Incrementally updated tables stored as plain files, so any tool can read them in place.

Tables are partitioned, and lookups and updates read only the partitions that contain their keys.
Changes are described as `Write` objects and committed by a `Journal`.
"""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.clock import HOUR, period_index, utc_date
from wickline.functions.literals import empty_table
from wickline.operators.lookups import BROADCAST_ROWS, broadcast_by_count
from wickline.schemas import to_ddl
from wickline.sources.folders import checkpoint, children, exists
from wickline.sources.formats import configure_file_reader

# Lookups that touch more hours than this skip the time filter and scan full day partitions.
_MAX_LISTED_HOURS = 48
# Above this many partitions, one table-wide operation is cheaper than one per partition.
PARTITION_COUNT_THRESHOLD = 64
_KEY_COLUMN = "_key"


class Write(NamedTuple):
    """Rows to write to a table, overwriting the partitions in `replaces` and appending to others."""

    table: "PlainTable"
    rows: DataFrame
    replaces: Iterable[str] = ()


class _Reach(NamedTuple):
    parts: set[str]
    keys: int
    condition: Column


@dataclass(frozen=True)
class PlainTable:
    """A table with one `<partition>=<part>` directory per partition, as defined by subclasses."""

    spark: SparkSession
    root: str
    name: str
    columns: dict[str, str]
    keys: tuple[str, ...]

    file_format: ClassVar[str] = "parquet"
    partition: ClassVar[str]
    # Placeholder partition that preserves the schema of an empty table.
    blank_part: ClassVar[str] = "0"

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    def layout(self) -> dict[str, Any]:
        """Return serializable arguments for `build_plain_table`, excluding session and location."""
        location_fields = ("spark", "root", "name")
        options = {
            name: value
            for name, value in vars(self).items()
            if name not in location_fields
        }
        return {"kind": type(self).__name__, **options}

    def part(self) -> Column:
        """Return the expression that computes a row's partition value."""
        raise NotImplementedError

    def folder(self, part: str) -> str:
        return f"{self.path}/{self.partition}={part}"

    def parts(self) -> list[str]:
        return [name.partition("=")[2] for name in children(self.spark, self.path)]

    def stored_parts(self, parts: Iterable[str]) -> list[str]:
        """Return the given partitions that exist in the table, sorted."""
        requested_parts = sorted(parts)
        if len(requested_parts) > PARTITION_COUNT_THRESHOLD:
            return sorted(set(self.parts()).intersection(requested_parts))
        return [
            part for part in requested_parts if exists(self.spark, self.folder(part))
        ]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        if parts is None:
            paths = [self.path] if exists(self.spark, self.path) else []
        else:
            paths = [self.folder(part) for part in self.stored_parts(parts)]
        if not paths:
            return empty_table(self.spark, self.columns)
        reader = configure_file_reader(self.spark.read, self.file_format).schema(
            to_ddl(self.columns)
        )
        return reader.load(paths).select(*self.columns)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match `keys`, using null-safe equality.

        `keys` must be stored or checkpointed, and its columns must determine the partition. Small
        key sets are broadcast to avoid shuffling the stored rows.
        """
        scope = self._reach(keys)
        return self._joined(
            self.read(scope.parts).where(scope.condition), keys, scope, "left_semi"
        )

    def including(self, keys: DataFrame) -> DataFrame:
        """Return a superset of `matching(keys)`, for joins that ignore unmatched rows.

        Key sets too large to broadcast are used only to prune the scan, which avoids a shuffle.
        """
        scope = self._reach(keys)
        stored_df = self.read(scope.parts).where(scope.condition)
        if scope.keys > BROADCAST_ROWS:
            return stored_df
        return self._joined(stored_df, keys, scope, "left_semi")

    def appending(self, rows: DataFrame) -> Write:
        return Write(self, rows)

    def replacing(self, stale_keys: DataFrame, rows: DataFrame) -> Write:
        """Build a write that deletes rows matching `stale_keys` and inserts `rows`.

        Only the partitions of the stale keys are rewritten.
        """
        scope = self._reach(stale_keys)
        retained_df = self._joined(
            self.read(scope.parts), stale_keys, scope, "left_anti"
        )
        return Write(self, retained_df.union(rows.select(*self.columns)), scope.parts)

    def _reach(self, keys: DataFrame) -> _Reach:
        partition_expr = (
            F.col(self.partition) if self.partition in keys.columns else self.part()
        )
        key_counts = dict(keys.groupBy(partition_expr.cast("string")).count().collect())
        return _Reach(set(key_counts), sum(key_counts.values()), F.lit(True))

    def _joined(
        self, stored_df: DataFrame, keys: DataFrame, scope: _Reach, how: str
    ) -> DataFrame:
        join_key = F.struct(*keys.columns).alias(_KEY_COLUMN)
        keyed_df = stored_df.withColumn(self.partition, self.part()).select(
            "*", join_key
        )
        lookup_df = broadcast_by_count(keys.select(join_key), scope.keys)
        return keyed_df.join(lookup_df, _KEY_COLUMN, how).select(*self.columns)


@dataclass(frozen=True)
class DayTable(PlainTable):
    """A table partitioned by the UTC date of the column named by `time`."""

    time: str = "ts"

    partition = "day"
    blank_part = "1970-01-01"

    def part(self) -> Column:
        return utc_date(self.time)

    def current(self, rows: DataFrame) -> DataFrame:
        """Return the current version of each row. A no-op, as this table has no revisions."""
        return rows

    def replacing_from(self, stale_keys: DataFrame, rows: DataFrame) -> Write:
        """Build a write that inserts `rows` and deletes from the earliest stale key to end of day.

        This needs only one cutoff per series and day, so stored rows can be filtered without a
        shuffle.
        """
        series_day_key = F.struct(
            *(key for key in self.keys if key != self.time), self.partition
        )
        dated_keys = stale_keys.withColumn(self.partition, self.part())
        min_time = F.min(self.time).alias("_since")
        cutoffs_df = checkpoint(
            dated_keys.groupBy(series_day_key.alias(_KEY_COLUMN)).agg(min_time)
        )
        scope = self._reach(cutoffs_df.select(f"{_KEY_COLUMN}.*"))
        stored_df = self.read(scope.parts).withColumn(self.partition, self.part())
        keyed_df = stored_df.withColumn(_KEY_COLUMN, series_day_key)
        joined_df = keyed_df.join(
            broadcast_by_count(cutoffs_df, scope.keys), _KEY_COLUMN, "left"
        )
        retained_df = joined_df.where(f"_since IS NULL OR {self.time} < _since").select(
            *self.columns
        )
        return Write(self, retained_df.union(rows.select(*self.columns)), scope.parts)

    def _reach(self, keys: DataFrame) -> _Reach:
        """Compute the scan scope, with one time range filter per hour if the keys have timestamps.

        A late key then widens the scan only within its own hour.
        """
        if self.time not in keys.columns:
            return super()._reach(keys)
        micros = F.unix_micros(self.time)
        by_hour = keys.groupBy(
            self.part().cast("string"), period_index(self.time, HOUR)
        )
        hourly_stats = by_hour.agg(F.count("*"), F.min(micros), F.max(micros)).collect()
        condition = F.lit(True)
        if 0 < len(hourly_stats) <= _MAX_LISTED_HOURS:
            time_ranges = (
                (F.timestamp_micros(F.lit(bound)) for bound in row[3:])
                for row in hourly_stats
            )
            condition = reduce(
                operator.or_,
                (F.col(self.time).between(*bounds) for bounds in time_ranges),
            )
        return _Reach(
            {row[0] for row in hourly_stats},
            sum(row[2] for row in hourly_stats),
            condition,
        )


@dataclass(frozen=True)
class RevisionTable(DayTable):
    """A day-partitioned table where a row is updated by appending it with a higher `revision`."""

    def current(self, rows: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self.columns), "revision").alias("row")
        return rows.groupBy(*self.keys).agg(latest_row).select("row.*")


@dataclass(frozen=True)
class BucketTable(PlainTable):
    """A table partitioned into hash buckets by its first key column."""

    buckets: int = 64

    partition = "bucket"

    def part(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets))


@dataclass(frozen=True)
class RunTable(PlainTable):
    """A table partitioned by the `run_no` column."""

    partition = "run"

    def part(self) -> Column:
        return F.col("run_no")


@dataclass(frozen=True)
class CsvLog(PlainTable):
    """An append-only directory of CSV files, each with a header."""

    file_format = "csv"
    partition = "part"

    def part(self) -> Column:
        return F.lit(0)

    def folder(self, part: str) -> str:
        return self.path

    def follow(self) -> DataFrame:
        """Read the log as a streaming DataFrame."""
        reader = configure_file_reader(self.spark.readStream, self.file_format)
        return reader.schema(to_ddl(self.columns)).load(self.path)


def build_plain_table(
    spark: SparkSession, root: str, name: str, kind: str, **options: Any
) -> PlainTable:
    table_classes = (DayTable, RevisionTable, BucketTable, RunTable, CsvLog)
    return {cls.__name__: cls for cls in table_classes}[kind](
        spark, root, name, **options
    )
