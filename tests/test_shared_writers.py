"""Tests for merging a writer's bars into the shared candle table."""

import pytest

from tests.market import append_table_file, minute_timestamps, random_walk_candles
from tests.support import collect_column
from wickline.plans import shared
from wickline.sources import plain_tables
from wickline.sources.folders import checkpoint


@pytest.mark.parametrize("broadcast_rows", [1, 1000])
def test_incoming_bars_are_checkpointed_only_once(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    def checkpoint_spy(df):
        checkpoint_row_counts.append(df.count())
        return checkpoint(df)

    bars = random_walk_candles("X", minute_timestamps(30))
    checkpoint_row_counts = []
    monkeypatch.setattr(shared, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(plain_tables, "BROADCAST_ROWS", broadcast_rows)
    entries = [[ts // 1000, *values] for _, ts, *values in bars[10:]]
    append_table_file(tmp_path, "candle_pages", [(1, "X", 0, 0, str(entries))])
    input_dir = append_table_file(tmp_path, "candles", bars[:20] + bars[5:15])
    shared_df = shared.fill_shared_candles(
        spark, input_dir, writers=("download", "archive")
    )
    assert (
        collect_column(shared_df, "source", "ts")
        == ["archive"] * 20 + ["download"] * 10
    )
    # One checkpoint for the parsed page entries, then one for each writer's bars.
    assert checkpoint_row_counts == [20, 20, 20]
