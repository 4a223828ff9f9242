"""Chain Arrow batch transformations so they share one round trip to a Python worker."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.schemas import to_ddl

Batches = Iterator[pa.RecordBatch]


class BatchStep(NamedTuple):
    """A step whose `compute` yields each batch, in order, with `outputs` derived from `inputs`.

    Outputs replace existing columns of the same name. Columns in `dropped` are not passed through.
    """

    compute: Callable[[Batches], Iterator[tuple[pa.RecordBatch, list[pa.Array]]]]
    inputs: Sequence[str]
    outputs: dict[str, str]
    dropped: frozenset[str] = frozenset()

    def kept(self, columns: Iterable[str]) -> list[str]:
        return [
            name
            for name in columns
            if name not in self.dropped and name not in self.outputs
        ]

    def run(self, batches: Batches) -> Batches:
        for batch, output_arrays in self.compute(batches):
            passthrough_cols = self.kept(batch.schema.names)
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *output_arrays],
                [*passthrough_cols, *self.outputs],
            )


def apply_batch_steps(df: DataFrame, steps: Sequence[BatchStep]) -> DataFrame:
    """Apply the steps in order, sending only columns that are read or retained to the worker."""
    input_cols = {name for step in steps for name in step.inputs}
    pruned_df = df.drop(*(name for step in steps for name in step.dropped - input_cols))
    dtypes = dict(pruned_df.dtypes)
    for step in steps:
        dtypes = {name: dtypes[name] for name in step.kept(dtypes)} | step.outputs

    def run_steps(batches: Batches) -> Batches:
        return reduce(lambda acc, step: step.run(acc), steps, batches)

    return pruned_df.mapInArrow(run_steps, to_ddl(dtypes))
