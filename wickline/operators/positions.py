"""Remove overlapping trades to simulate an account that holds one position at a time.

Whether a trade is taken depends on all earlier selections, which a window function cannot express.
However, the only state a segment needs is the exit time of the last trade taken before it. Each
segment of a long ledger therefore builds a small transition table from possible start times to
final exit times. These are chained per ledger, and all segments are then filtered in parallel.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.operators.segments import SEGMENT
from wickline.operators.series import INHERITED, Series, running_max
from wickline.operators.vectorized import build_output_schema

_NO_PRIOR_EXIT = np.iinfo(np.int64).min


def drop_overlapping_trades(trades: Series) -> Series:
    """Keep only trades that enter at or after the exit of the previously selected trade."""
    intervals = trades.with_columns(
        opens=F.unix_micros("entry_time"),
        closes=F.unix_micros("exit_time"),
        busy_until=F.lit(_NO_PRIOR_EXIT),
    )
    if intervals.cut is not None:
        seeded_df = intervals.cut.drop("busy_until").join(
            _segment_prior_exits(intervals), intervals.segment_keys
        )
        intervals = replace(intervals, cut=seeded_df)
    return intervals.per_segment(_drop_overlaps).keep(*trades.columns)


def _drop_overlaps(rows: DataFrame, window: WindowSpec) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_exit = _NO_PRIOR_EXIT
        for batch in filter(len, batches):
            inputs = batch.select(["place", "busy_until", "opens", "closes"])
            row_number, prior_exits, entry_times, exit_times = (
                column.to_numpy() for column in inputs.columns
            )
            starts = np.union1d(0, np.flatnonzero(row_number == 1))
            busy_until = np.where(
                row_number[starts] == 1, prior_exits[starts], last_exit
            )
            selected = _select_non_overlapping(
                starts, busy_until, entry_times, exit_times
            )
            last_exit = np.append(
                busy_until[-1], exit_times[starts[-1] :][selected[starts[-1] :]]
            )[-1]
            yield batch.filter(selected)

    numbered_df = rows.withColumn("place", F.row_number().over(window))
    return numbered_df.mapInArrow(filter_batches, numbered_df.schema)


def _select_non_overlapping(
    starts: np.ndarray,
    busy_until: np.ndarray,
    entry_times: np.ndarray,
    exit_times: np.ndarray,
) -> np.ndarray:
    """Return a mask of the selected trades in concatenated ledgers that begin at `starts`.

    Each trade points to the next trade that does not overlap it. Pointer doubling then marks the
    selected chains of all ledgers in a logarithmic number of steps.
    """
    count = len(entry_times)
    sorted_entries = np.sort(entry_times)
    indices = np.arange(count)
    ends = np.append(starts[1:], count)
    ledger_ids = np.searchsorted(starts, indices, side="right") - 1
    sort_keys = ledger_ids * (count + 1) + np.searchsorted(sorted_entries, entry_times)

    def find_next_trade(
        ledgers: np.ndarray, min_time: np.ndarray, min_idx: np.ndarray
    ) -> np.ndarray:
        next_idx = np.searchsorted(
            sort_keys, ledgers * (count + 1) + np.searchsorted(sorted_entries, min_time)
        )
        next_idx = np.maximum(next_idx, min_idx)
        return np.where(next_idx < ends[ledgers], next_idx, count)

    selected = np.zeros(count + 1, bool)
    selected[find_next_trade(ledger_ids[starts], busy_until, starts)] = True
    jump = np.append(find_next_trade(ledger_ids, exit_times, indices + 1), count)
    for _ in range(count.bit_length()):
        selected[jump[selected]] = True
        jump = jump[jump]
    return selected[:-1]


def _last_exits(entry_times: np.ndarray, exit_times: np.ndarray) -> np.ndarray:
    """Return the final exit time of the non-overlapping chain that starts at each trade."""
    indices = np.arange(len(entry_times))
    successor = np.maximum(indices + 1, np.searchsorted(entry_times, exit_times))
    last_idx = np.where(successor < len(entry_times), successor, indices)
    for _ in range(len(entry_times).bit_length()):
        last_idx = last_idx[last_idx]
    return exit_times[last_idx]


def _segment_prior_exits(intervals: Series) -> DataFrame:
    """Return, for each segment, the exit time of the last trade selected in earlier segments."""
    keys = intervals.segment_keys
    order_by = list(intervals.order)

    def build_transitions(segment: pd.DataFrame) -> pd.DataFrame:
        segment = segment.sort_values(order_by)
        segment["last_exit"] = _last_exits(*segment[["opens", "closes"]].to_numpy().T)
        candidates = segment.drop_duplicates("opens")
        # Earlier trades cannot block entries past their latest exit, and consecutive candidates
        # with the same final exit need only one row.
        candidates = candidates.head(
            (candidates["opens"] < candidates["latest_exit"]).sum() + 1
        )
        is_group_end = np.append(np.diff(candidates["last_exit"]) != 0, True)
        return candidates.loc[is_group_end, [*keys, "opens", "last_exit"]]

    def chain_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segment = None
        busy_until = _NO_PRIOR_EXIT
        is_resolved = False
        for batch in batches:
            segment_starts, prior_exits = [], []
            for row_idx, transition in enumerate(batch.to_pylist()):
                if transition["place"] == 1:
                    segment, busy_until = None, _NO_PRIOR_EXIT
                if transition[SEGMENT] != segment:
                    segment, is_resolved = transition[SEGMENT], False
                    segment_starts.append(row_idx)
                    prior_exits.append(busy_until)
                if not is_resolved and transition["opens"] >= busy_until:
                    busy_until = transition["last_exit"]
                    is_resolved = True
            key_batch = batch.select(keys).take(pa.array(segment_starts, pa.int64()))
            yield key_batch.append_column(
                "busy_until", pa.array(prior_exits, pa.int64())
            )

    latest_exit = F.coalesce(F.col(INHERITED)["exit"], F.lit(_NO_PRIOR_EXIT)).alias(
        "latest_exit"
    )
    segments = intervals.cut.join(intervals.inherited(exit=running_max("closes")), keys)
    transition_schema = build_output_schema(
        segments, keys, {"opens": "bigint", "last_exit": "bigint"}
    )
    ledger_window = Window.partitionBy(*intervals.keys).orderBy(SEGMENT, "opens")
    return (
        segments.select(*keys, *order_by, "opens", "closes", latest_exit)
        .groupBy(*keys)
        .applyInPandas(build_transitions, transition_schema)
        .withColumn("place", F.row_number().over(ledger_window))
        .mapInArrow(
            chain_transitions,
            build_output_schema(segments, keys, {"busy_until": "bigint"}),
        )
    )
