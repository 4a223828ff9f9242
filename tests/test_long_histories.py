"""Tests that long histories, which hold most bars in a large archive, avoid redundant passes."""

import re
from unittest.mock import Mock

import pytest

from tests.market import append_table_file, minute_timestamps, random_walk_candles
from wickline.operators import segments
from wickline.operators.averages import seed_segments
from wickline.plans import stages


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    return append_table_file(
        tmp_path_factory.mktemp("market"),
        "candles",
        random_walk_candles("X", minute_timestamps(900)),
    )


def test_history_without_oversized_spans_is_counted_once(
    cramped_spark, market, monkeypatch
):
    recount_spy = Mock(wraps=segments._cut_crowded_spans)
    monkeypatch.setattr(segments, "_cut_crowded_spans", recount_spy)
    assert stages.read_archive_bars(cramped_spark, market).cut.count() == 900
    assert not recount_spy.called


def test_ema_seeding_uses_broadcast_join(cramped_spark, market, capsys):
    seed_segments(stages.read_archive_bars(cramped_spark, market), 5).cut.explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["BroadcastHashJoin"]
