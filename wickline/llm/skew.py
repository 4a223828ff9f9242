"""Joins and row numbering for skewed data, where one group may hold any fraction of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.lookups import broadcast_if_small
from wickline.sources.folders import checkpoint_with_file_packing

HEAVY_GROUPS = 10_000

# A monotonically increasing id has the row number in its low bits and the partition id above them.
_ROW_BITS = 33


def with_group_columns(
    rows: DataFrame, groups: DataFrame, key: str, size: str
) -> DataFrame:
    """Left-join `groups`, a materialised table with one row per `key` and its row count in `size`.

    The `HEAVY_GROUPS` largest groups are broadcast, and their rows are salted to spread them across
    the shuffle join used for the rest. No join key then has more than 1 / `HEAVY_GROUPS` of the rows.
    """
    values = F.struct(*groups.drop(key).columns)
    heavy_groups = groups.orderBy(F.desc(size), key).limit(HEAVY_GROUPS)
    shuffle_lookup = groups.select(
        key, F.lit(0).cast("bigint").alias("_salt"), values.alias("_light")
    )
    salt = F.when(F.isnull("_heavy"), 0).otherwise(F.xxhash64(*rows.columns))
    return (
        rows.join(
            F.broadcast(heavy_groups.select(key, values.alias("_heavy"))), key, "left"
        )
        .withColumn("_salt", salt)
        .join(shuffle_lookup, [key, "_salt"], "left")
        .withColumn("_found", F.coalesce("_heavy", "_light"))
        .select(*rows.columns, "_found.*")
    )


def with_position(
    rows: DataFrame, group_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based `position` in its group (nulls first) and the group's `size`.

    Rows are range-partitioned and sorted, and only the counts per group and partition go through a
    window. The checkpoints fix the tie order and the sampled range bounds, so a retried task
    assigns the same positions.
    """
    sort_columns = [group_column, *order_by, "_serial"]
    row_id = F.monotonically_increasing_id()
    checkpointed = checkpoint_with_file_packing(rows.withColumn("_serial", row_id))
    sorted_rows = checkpointed.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    numbered = checkpoint_with_file_packing(
        sorted_rows.withColumn("_serial", row_id)
    ).withColumn(
        "_stretch",
        F.struct(group_column, F.shiftright("_serial", _ROW_BITS).alias("task")),
    )
    group_window = Window.partitionBy(f"_stretch.{group_column}")
    preceding_count = F.sum("rows").over(group_window.orderBy("_stretch.task")) - F.col(
        "rows"
    )
    partition_offsets = (
        numbered.groupBy("_stretch")
        .agg(F.count("*").alias("rows"), F.min("_serial").alias("first"))
        .withColumns(
            {
                "position": preceding_count - F.col("first"),
                "size": F.sum("rows").over(group_window),
            }
        )
    )
    return (
        numbered.join(
            broadcast_if_small(partition_offsets.drop("rows", "first")), "_stretch"
        )
        .withColumn("position", F.col("position") + F.col("_serial"))
        .drop("_stretch", "_serial")
    )
