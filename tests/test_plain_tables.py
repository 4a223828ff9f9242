"""Tests for lookup scan pruning and atomic commits on plain Parquet tables."""

import shutil

import pytest

from tests.market import START, to_arrow_table, minute_timestamps, random_walk_candles
from tests.support import (
    assert_same_rows_as_files,
    get_data_file_mtimes,
    make_input_df,
    stopped_after_moves,
)
from wickline.functions.clock import DAY
from wickline.functions.literals import create_literal_df
from wickline.operators import lookups
from wickline.schemas import BAR_KEY, TABLE_SCHEMAS
from wickline.sources.journal import ConcurrentChangeError
from wickline.sources.plain_tables import DayTable, RevisionTable
from wickline.sources.workspace import Workspace

BARS_BY_DAY = [
    random_walk_candles("X", minute_timestamps(200, START + day * DAY))
    for day in range(4)
]


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "out put"))


@pytest.fixture
def table(workspace):
    return workspace.plain(DayTable, "bars", TABLE_SCHEMAS["candles"], BAR_KEY)


def make_bar_keys_df(spark, bars: list[tuple]):
    return make_input_df(spark, "candles", bars).select(*BAR_KEY)


def collect_plan_nodes(node) -> list:
    """Return all operators in an executed plan, including those in completed query stages."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return collect_plan_nodes(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return collect_plan_nodes(node.plan())
    children = (node.children().apply(i) for i in range(node.children().size()))
    return [
        node,
        *(descendant for child in children for descendant in collect_plan_nodes(child)),
    ]


@pytest.mark.parametrize("moves", [1, 2, 3, 4, 5])
def test_commit_interrupted_at_any_step_is_recovered(
    spark, workspace, table, monkeypatch, moves
):
    other_table = workspace.plain(DayTable, "other", TABLE_SCHEMAS["candles"], BAR_KEY)
    existing_rows = BARS_BY_DAY[0] + BARS_BY_DAY[1] + BARS_BY_DAY[2][:9]
    workspace.journal("test").commit(
        [table.appending(make_input_df(spark, "candles", existing_rows))]
    )
    new_rows = [(*BARS_BY_DAY[1][0][:6], -1.0), *BARS_BY_DAY[2][9:], *BARS_BY_DAY[3]]
    writes = [
        table.replacing(
            make_bar_keys_df(spark, BARS_BY_DAY[0] + BARS_BY_DAY[1][:2]),
            make_input_df(spark, "candles", new_rows),
        ),
        other_table.appending(make_input_df(spark, "candles", BARS_BY_DAY[0])),
    ]
    with stopped_after_moves(monkeypatch, moves):
        workspace.journal("test").commit(writes, mark=7)
    if moves == 3:
        # Simulate an overwrite interrupted after deleting a partition but before rewriting it.
        shutil.rmtree(table.folder("2024-02-29"))
    journal = workspace.journal("test")
    assert (journal.changes, journal.notes) == (2, {"mark": 7})
    assert_same_rows_as_files(
        to_arrow_table("candles", BARS_BY_DAY[1][2:] + BARS_BY_DAY[2][:9] + new_rows),
        table.path,
    )
    assert_same_rows_as_files(
        to_arrow_table("candles", BARS_BY_DAY[0]), other_table.path
    )


def test_concurrent_writer_is_rejected(spark, workspace, table):
    slow_writer = workspace.journal("test")
    quick_writer = workspace.journal("test")
    quick_writer.commit(
        [table.appending(make_input_df(spark, "candles", BARS_BY_DAY[0]))],
        writer="quick",
    )
    with pytest.raises(ConcurrentChangeError):
        slow_writer.commit(
            [table.appending(make_input_df(spark, "candles", BARS_BY_DAY[1]))],
            writer="slow",
        )
    assert_same_rows_as_files(to_arrow_table("candles", BARS_BY_DAY[0]), table.path)


def test_empty_table_preserves_schema(spark, workspace, table):
    workspace.journal("test").commit([table.appending(table.read())])
    assert (
        dict(spark.read.parquet(table.path).drop("day").dtypes)
        == TABLE_SCHEMAS["candles"]
    )


def test_lookup_avoids_shuffle_and_scans_constant_rows_as_partition_grows(
    spark, workspace, table
):
    journal = workspace.journal("test")
    current_day_bars = BARS_BY_DAY[1]
    scanned_row_counts = []
    journal.commit(
        [
            table.appending(
                make_input_df(spark, "candles", BARS_BY_DAY[0] + current_day_bars[:2])
            )
        ]
    )
    for count in range(4, 22, 2):
        journal.commit(
            [
                table.appending(
                    make_input_df(spark, "candles", current_day_bars[count - 2 : count])
                )
            ]
        )
        if count in (4, 20):
            matched_df = table.matching(
                make_bar_keys_df(spark, current_day_bars[count - 1 : count + 1])
            )
            assert len(matched_df.collect()) == 1
            nodes = collect_plan_nodes(matched_df._jdf.queryExecution().executedPlan())
            assert "Exchange" not in [node.nodeName() for node in nodes]
            (scan,) = (
                node for node in nodes if node.nodeName().startswith("Scan parquet")
            )
            scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
            assert all("day=2024-02-29" in path for path in matched_df.inputFiles())
    assert scanned_row_counts == [2, 2]
    assert len(get_data_file_mtimes(table.path)) == 11 and not get_data_file_mtimes(
        workspace.path("journals")
    )


def test_lookup_matches_when_keys_exceed_in_list_and_broadcast_limits(
    spark, workspace, table, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 1)
    bars = random_walk_candles("X", minute_timestamps(6000)[::60])
    workspace.journal("test").commit(
        [table.appending(make_input_df(spark, "candles", bars[:80]))]
    )
    assert table.matching(make_bar_keys_df(spark, bars[20:])).count() == 60


def test_current_returns_latest_revision_per_key(spark, workspace):
    columns = {"key": "int", "ts": "timestamp", "value": "string", "revision": "int"}
    table = workspace.plain(RevisionTable, "pairs", columns, ("key",))
    expected = {}
    for revision, value in enumerate("azb"):
        rows = [
            (key, "2024-01-01", value, revision) for key in (revision, revision + 1, -1)
        ]
        workspace.journal("test").commit(
            [table.appending(create_literal_df(spark, rows, **columns))]
        )
        expected |= {row[0]: value for row in rows}
        assert (
            dict(table.current(table.read()).select("key", "value").collect())
            == expected
        )
