"""Range partitioning by id, to process a table in id order without a single-partition sort."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.skew import with_position

MAX_LOTS = 1 << 16
_MARKERS_PER_RANGE = 16


@dataclass(frozen=True)
class IdRanges:
    """Id ranges that end at every 16th marker; one `doc_id` in `stride` is a marker, chosen by hash.

    Ranges are therefore independent of the table's partitioning and size. Rows are shuffled into at
    most `MAX_LOTS` lots (batches of whole ranges), and only the lots' `bounds` are collected.
    """

    stride: int
    ranges_per_lot: int
    bounds: list[int]

    @classmethod
    def of(cls, rows: DataFrame, rows_per_range: int) -> Self:
        stride = max(rows_per_range // _MARKERS_PER_RANGE, 1)
        markers = (
            rows.select("doc_id", F.lit(0).alias("all"))
            .where(_is_marker_id(stride))
            .distinct()
        )
        ranked_markers = with_position(markers, "all", ["doc_id"])
        ranges_per_lot = max(
            math.ceil(ranked_markers.count() / _MARKERS_PER_RANGE / MAX_LOTS), 1
        )
        upper_bounds = ranked_markers.where(
            (F.col("position") + 1) % (ranges_per_lot * _MARKERS_PER_RANGE) == 0
        )
        return cls(
            stride, ranges_per_lot, sorted(upper_bounds.toArrow()["doc_id"].to_pylist())
        )

    def lot(self) -> Column:
        """Return the lot index by binary search: the number of bounds below the id, or 0 if null."""
        bounds_array = F.from_json(F.lit(json.dumps(self.bounds)), "array<bigint>")
        steps = [
            1 << bit for bit in reversed(range(max(len(self.bounds).bit_length(), 1)))
        ]

        def advance(index: Column, step: Column) -> Column:
            exceeds_bound = F.get(bounds_array, index + step - 1) < F.col("doc_id")
            return F.when(exceeds_bound, index + step).otherwise(index)

        return F.aggregate(F.lit(steps), F.lit(0), advance)

    def in_order(self, rows: DataFrame, *tiebreakers: str) -> DataFrame:
        """Add `id_range` and co-locate each range's rows, sorted by id, in a single shuffle."""
        window = Window.partitionBy("lot").orderBy("doc_id", *tiebreakers)
        previous_marker = F.lag(
            F.when(_is_marker_id(self.stride), F.col("doc_id"))
        ).over(window)
        marker_count = F.count_if(F.col("passed") != F.col("doc_id")).over(window)
        range_offset = F.col("lot").cast("bigint") * self.ranges_per_lot
        with_lots = rows.withColumn("lot", self.lot()).withColumn(
            "passed", previous_marker
        )
        with_ranges = with_lots.withColumn(
            "id_range", range_offset + F.floor(marker_count / _MARKERS_PER_RANGE)
        )
        return with_ranges.drop("lot", "passed")


def with_next_smaller(
    rows: DataFrame,
    columns: Sequence[str],
    rows_per_range: int = 256,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Add `columns` from the row with the next smaller `doc_id`, as `next_<name>`.

    The order wraps around: the smallest id gets the values of the largest, and a single row gets
    its own. Null ids sort first, and rows with the same id are consecutive. The last row of each
    lot is replicated to the next lot, so a single shuffle covers all rows.

    Computing the lot bounds takes two passes over `doc_id`, in which Spark cannot prune a Python
    step. If `rows` is the output of one, pass its input as `ids`, which must have the same ids.
    """
    ids = rows if ids is None else ids
    ranges = IdRanges.of(ids, rows_per_range)
    max_id = ids.agg(F.max("doc_id")).first()[0]
    upper_bounds = {*ranges.bounds, max_id}
    is_last = (
        F.lit(True)
        if max_id is None
        else F.expr(f"doc_id IN ({', '.join(map(str, upper_bounds))})")
    )
    lot_offsets = F.when(is_last, F.lit([0, 1])).otherwise(F.lit([0]))
    window = Window.partitionBy("_lot").orderBy(F.desc("_visitor"), "doc_id")
    return (
        rows.withColumn("_visitor", F.explode(lot_offsets))
        .withColumn("_lot", (ranges.lot() + F.col("_visitor")) % len(upper_bounds))
        .withColumns({f"next_{name}": F.lag(name).over(window) for name in columns})
        .where("_visitor = 0")
        .drop("_visitor", "_lot")
    )


def _is_marker_id(stride: int) -> Column:
    return F.col("doc_id").isNotNull() & (
        F.pmod(F.xxhash64("doc_id"), F.lit(stride)) == 0
    )
