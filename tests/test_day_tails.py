"""Replacing a day's trailing rows uses one key per symbol and day, however many rows are stale."""

from tests.market import START, to_arrow_table, minute_timestamps, random_walk_candles
from tests.support import assert_same_rows_as_files, make_input_df
from tests.test_plain_tables import collect_plan_nodes, make_bar_keys_df
from wickline.functions.clock import DAY
from wickline.operators import lookups
from wickline.schemas import BAR_KEY, TABLE_SCHEMAS
from wickline.sources.plain_tables import DayTable
from wickline.sources.workspace import Workspace


def test_join_with_stale_keys_does_not_shuffle_retained_rows(
    cramped_spark, tmp_path, monkeypatch
):
    spark = cramped_spark
    workspace = Workspace(cramped_spark, str(tmp_path))
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 5)
    table = workspace.plain(DayTable, "bars", TABLE_SCHEMAS["candles"], BAR_KEY)
    day1, day2, day3 = (
        random_walk_candles("X", minute_timestamps(50, START + day * DAY))
        for day in range(3)
    )
    unaffected_rows = random_walk_candles("x", minute_timestamps(50)) + day3
    new_rows = [(*day2[0][:6], 0.5)]
    journal = workspace.journal("test")
    journal.commit(
        [
            table.appending(
                make_input_df(spark, "candles", day1 + day2 + unaffected_rows)
            )
        ]
    )
    stale_keys_df = make_bar_keys_df(spark, day1[20:] + day2)
    write = table.replacing_from(
        stale_keys_df, make_input_df(spark, "candles", new_rows)
    )
    write.rows.collect()
    nodes = collect_plan_nodes(write.rows._jdf.queryExecution().executedPlan())
    assert "Exchange" not in [node.nodeName() for node in nodes]
    assert write.replaces == {"2024-02-28", "2024-02-29"}
    journal.commit([write])
    assert_same_rows_as_files(
        to_arrow_table("candles", day1[:20] + new_rows + unaffected_rows), table.path
    )
