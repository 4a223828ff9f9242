"""Helpers for applying vectorised Arrow functions to a DataFrame column."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickline.llm.arrays import slice_batch_by_bytes


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches into slices holding about `slice_bytes` of `column` each.

    Workers are reused across tasks and allocators retain freed memory, so unused memory is released
    to the OS before each batch. Otherwise the peak memory of successive operators would add up.
    """
    for batch in batches:
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        yield from slice_batch_by_bytes(batch, column, slice_bytes)


def with_computed_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    output_ddl: str,
    keep_input: bool = True,
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Add the columns declared in `output_ddl`, computed from a text or binary column.

    `compute` receives about `slice_bytes` of the column at a time, and values are never split.
    Existing columns with the same name as an output are replaced. There is no shuffle.
    """
    added_schema = StructType.fromDDL(output_ddl)
    dropped_names = {
        name.lower() for name in added_schema.names + ([] if keep_input else [column])
    }
    passthrough_indices = [
        index
        for index, name in enumerate(df.columns)
        if name.lower() not in dropped_names
    ]
    schema = StructType(
        [df.schema[index] for index in passthrough_indices] + added_schema.fields
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, slice_bytes):
            columns = [
                *batch.select(passthrough_indices).columns,
                *compute(batch[column]),
            ]
            yield pa.record_batch(columns, names=schema.names)

    return df.mapInArrow(append_columns, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable, *args: Any
) -> Callable[[], Any]:
    """Return a getter for `factory(*args)`, built once per Python worker and reused across tasks.

    The arguments are broadcast, so they must be plain values that are known to be small.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
