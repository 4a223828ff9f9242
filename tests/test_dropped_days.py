"""A write that drops most of a table's day partitions runs as a single full overwrite."""

import shutil
from pathlib import Path

import pytest

from tests.market import START, to_arrow_table, random_walk_candles
from tests.support import (
    assert_same_rows_as_files,
    make_input_df,
    count_spark_jobs,
    stopped_after_moves,
)
from tests.test_plain_tables import make_bar_keys_df
from wickline.functions.clock import DAY
from wickline.schemas import BAR_KEY, TABLE_SCHEMAS
from wickline.sources.plain_tables import DayTable
from wickline.sources.workspace import Workspace

*HELD, NEW = random_walk_candles("X", [START + day * DAY for day in range(71)])


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path))


@pytest.fixture
def table(spark, workspace):
    table = workspace.plain(DayTable, "bars", TABLE_SCHEMAS["candles"], BAR_KEY)
    workspace.journal("test").commit(
        [table.appending(make_input_df(spark, "candles", HELD))]
    )
    return table


@pytest.mark.parametrize(("dropped", "added"), [(67, [HELD[0], NEW]), (70, [])])
def test_avoids_one_spark_job_per_dropped_partition(
    spark, workspace, table, dropped, added
):
    write = table.replacing(
        make_bar_keys_df(spark, HELD[:dropped]), make_input_df(spark, "candles", added)
    )
    assert (
        count_spark_jobs(spark, lambda: workspace.journal("test").commit([write])) < 20
    )
    assert_same_rows_as_files(
        to_arrow_table("candles", HELD[dropped:] + added), table.path
    )
    assert (
        dict(spark.read.parquet(table.path).drop("day").dtypes)
        == TABLE_SCHEMAS["candles"]
    )


def test_recovers_from_interrupted_table_overwrite(
    spark, workspace, table, monkeypatch
):
    write = table.replacing(
        make_bar_keys_df(spark, HELD[:67]), make_input_df(spark, "candles", [NEW])
    )
    with stopped_after_moves(monkeypatch, 1):
        workspace.journal("test").commit([write])
    # Simulate an overwrite interrupted after deleting the table but before writing the new data.
    shutil.rmtree(table.path)
    workspace.journal("test")
    assert_same_rows_as_files(to_arrow_table("candles", [*HELD[67:], NEW]), table.path)


def test_directory_with_unmanaged_file_is_not_overwritten(spark, workspace, table):
    unmanaged_file = Path(table.path, "note.txt")
    unmanaged_file.write_text("mine")
    write = table.replacing(
        make_bar_keys_df(spark, HELD[:67]), make_input_df(spark, "candles", [])
    )
    workspace.journal("test").commit([write])
    assert unmanaged_file.read_text() == "mine"
    assert_same_rows_as_files(to_arrow_table("candles", HELD[67:]), table.path)
