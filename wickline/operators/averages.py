"""Propagate exponential moving average (EMA) state across the segments of a long series.

Over a chunk of bars, the distance from the EMA follows the affine map `d -> decay ** n * d + b`.
Each chunk is reduced to that map, and the maps of a series are composed to get the exact distances
at the first bar of every chunk. The kernel then resumes from those bars in all segments in parallel.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.kernels import EMA_DECAYS
from wickline.operators.lookups import broadcast_if_small
from wickline.operators.series import Series
from wickline.operators.vectorized import build_output_schema, append_outputs


def seed_segments(bars: Series, look_ahead: int) -> Series:
    """Set the initial EMA distances on the first bar of each segment and of its tail.

    The tail contains the bars whose look-ahead crosses the segment boundary. `Series.rolling`
    computes them separately from the segment's interior, so they need their own seed.
    """
    if bars.cut is None:
        return bars
    keys = bars.segment_keys
    chunk_number = F.row_number().over(Window.partitionBy(*bars.keys).orderBy("ts"))
    chunks = _summarise_segments(bars, look_ahead).withColumn("place", chunk_number)
    schema = build_output_schema(
        chunks, [*keys, "ts"], dict.fromkeys(EMA_DECAYS, "double")
    )
    start_states = chunks.mapInArrow(
        lambda batches: _propagate_ema_distances(batches, [*keys, "ts"]), schema
    )
    seeds_by_ts = F.map_from_entries(
        F.collect_list(F.struct("ts", F.struct(*EMA_DECAYS)))
    )
    # A broadcast join preserves the bar order. A sort-merge join would require another sort.
    seeds = broadcast_if_small(
        start_states.groupBy(*keys).agg(seeds_by_ts.alias("seeds"))
    )
    distances = {name: F.try_element_at("seeds", "ts")[name] for name in EMA_DECAYS}
    return replace(
        bars, cut=bars.cut.join(seeds, keys).withColumns(distances).drop("seeds")
    )


def _summarise_segments(bars: Series, look_ahead: int) -> DataFrame:
    """Return each chunk's size, first and last close, and contribution to the EMA distances."""
    window = bars.segment_window
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deltas_df = bars.cut.withColumns(
        {
            "later": F.count("*").over(full_window) - F.row_number().over(window),
            "move": F.col("close") - F.lag("close").over(window),
        }
    )
    remaining_bars = F.col("later")
    is_tail = remaining_bars <= look_ahead
    delta_in_chunk = F.when(remaining_bars != look_ahead, F.col("move"))
    age = F.when(is_tail, remaining_bars + 1).otherwise(remaining_bars - look_ahead)
    contributions = (
        F.sum(delta_in_chunk * F.pow(F.lit(decay), age))
        for decay in EMA_DECAYS.values()
    )
    initial_distances = (
        F.min_by(name, "ts") if name in bars.columns else F.lit(0.0)
        for name in EMA_DECAYS
    )
    return deltas_df.groupBy(*bars.segment_keys, is_tail.alias("is_end")).agg(
        F.min("ts").alias("ts"),
        F.count("*").alias("size"),
        F.min_by("close", "ts").alias("first_close"),
        F.max_by("close", "ts").alias("last_close"),
        F.array(*map(F.zeroifnull, contributions)).alias("added"),
        F.array(*map(F.zeroifnull, initial_distances)).alias("given"),
    )


def _propagate_ema_distances(
    batches: Iterator[pa.RecordBatch], key_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the EMA distances at each chunk's first bar. Each series' chunks must be in order."""
    decays = np.array(list(EMA_DECAYS.values()))
    end_state, last_close = np.zeros(len(decays)), 0.0
    for batch in batches:
        start_states = np.empty((len(batch), len(decays)))
        for start_state, chunk in zip(
            start_states, batch.drop_columns(key_cols).to_pylist(), strict=True
        ):
            propagated = decays * (end_state + (chunk["first_close"] - last_close))
            start_state[:] = chunk["given"] if chunk["place"] == 1 else propagated
            end_state = decays ** (chunk["size"] - 1) * start_state + chunk["added"]
            last_close = chunk["last_close"]
        yield append_outputs(
            batch.select(key_cols), dict(zip(EMA_DECAYS, start_states.T, strict=True))
        )
