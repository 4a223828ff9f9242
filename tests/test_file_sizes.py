"""Tests for the on-disk size of stored tables."""

from tests.market import minute_timestamps, random_walk_candles
from tests.support import assert_same_rows_as_files, get_data_file_mtimes, make_input_df
from wickline.sources.workspace import Workspace


def test_stored_candles_are_smaller_than_with_the_default_codec(spark, tmp_path):
    bars = [
        (*bar[:2], *(round(value, 1) for value in bar[2:]))
        for bar in random_walk_candles("X", minute_timestamps(5000))
    ]
    candles_df = make_input_df(spark, "candles", bars).coalesce(1)
    Workspace(spark, str(tmp_path)).store("ours", candles_df)
    candles_df.write.option("parquet.enable.dictionary", False).parquet(
        str(tmp_path / "default")
    )
    (workspace_file,), (default_file,) = (
        get_data_file_mtimes(tmp_path / name) for name in ("ours", "default")
    )
    assert workspace_file.stat().st_size < 0.8 * default_file.stat().st_size
    assert_same_rows_as_files(candles_df, tmp_path / "ours")
