"""Apply vectorized kernels to the Arrow batches of a sorted series."""

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.functions.kernels import Arrays
from wickline.operators.batches import Batches, BatchStep
from wickline.operators.series import POSITION, Rolling, Step
from wickline.schemas import BAR_VALUES, to_ddl

Kernel = Callable[[Arrays, np.ndarray], Arrays]
LookaheadKernel = Callable[[dict[str, pa.Array], np.ndarray], dict[str, pa.Array]]


def _mask_non_finite(values: np.ndarray) -> pa.Array:
    return pa.array(values, mask=~np.isfinite(values))


def append_outputs(batch: pa.RecordBatch, outputs: Arrays) -> pa.RecordBatch:
    """Append kernel outputs to a batch as columns, replacing non-finite values with null."""
    arrays = map(_mask_non_finite, outputs.values())
    return pa.record_batch(
        [*batch.columns, *arrays], names=[*batch.schema.names, *outputs]
    )


def _column_to_numpy(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a column to a NumPy array with nulls as NaN, or all NaN if the column is missing."""
    if name not in batch.schema.names:
        return np.full(len(batch), np.nan)
    return batch[name].to_numpy(zero_copy_only=False)


def build_output_schema(
    df: DataFrame, passthrough_columns: Sequence[str], new_columns: dict[str, str]
) -> str:
    dtypes = dict(df.dtypes)
    return to_ddl(
        {**{name: dtypes[name] for name in passthrough_columns}, **new_columns}
    )


def build_rolling_step(
    kernel: Kernel,
    inputs: Sequence[str],
    outputs: dict[str, str],
    lookback: int,
    keep: Sequence[str] = (),
    carried: Sequence[str] = (),
    finish: Step = lambda df: df,
) -> Rolling:
    """Build a step that computes `outputs` from `inputs` over each bar and up to `lookback` prior bars.

    Price and volume columns are returned from the Python worker only if listed in `keep`. Each
    batch is prefixed with the tail of the previous one, so a worker holds one batch at a time and
    has no per-series overhead. In `Series.rolling`, list kernels after native Spark windows.

    The `carried` outputs are also fed back as inputs. Their values are available for the tail of
    the previous batch and wherever the input rows already contain them, and are NaN elsewhere.
    """

    def process_batches(
        batches: Batches,
    ) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
        history = dict.fromkeys((POSITION, *inputs, *carried), np.empty(0, np.int32))
        for batch in batches:
            columns = {
                name: np.append(tail, _column_to_numpy(batch, name))
                for name, tail in history.items()
            }
            results = kernel(columns, columns[POSITION])
            yield batch, [
                _mask_non_finite(results[name][len(history[POSITION]) :])
                for name in outputs
            ]
            history = {
                name: results.get(name, columns[name])[-lookback:] for name in columns
            }

    batch_step = BatchStep(
        process_batches, inputs, outputs, frozenset(BAR_VALUES) - set(keep)
    )
    return Rolling(None, before=lookback, finish=finish, batched=batch_step)


def build_lookahead_step(
    kernel: LookaheadKernel,
    inputs: Sequence[str],
    outputs: dict[str, str],
    lookahead: int,
) -> BatchStep:
    """Build a step that computes `outputs` from `inputs` over each bar and up to `lookahead` later bars.

    Each batch is buffered until `lookahead` more rows have arrived or the input is exhausted.
    """

    def flush_oldest_batch(
        buffer: deque[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, list[pa.Array]]:
        batch_size = len(buffer[0])
        window = pa.Table.from_batches(buffer).slice(0, batch_size + lookahead)
        columns = {name: window[name].combine_chunks() for name in inputs}
        results = kernel(columns, window[POSITION].to_numpy())
        return buffer.popleft(), [results[name][:batch_size] for name in outputs]

    def process_batches(
        batches: Batches,
    ) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
        buffer = deque()
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) - len(buffer[0]) >= lookahead:
                yield flush_oldest_batch(buffer)
        while buffer:
            yield flush_oldest_batch(buffer)

    return BatchStep(process_batches, inputs, outputs)
