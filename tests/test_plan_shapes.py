"""Tests for physical plan properties that only matter at scale."""

import re

import pytest

from tests.market import minute_timestamps, random_walk_candles
from tests.support import make_input_df
from wickline import Strategy
from wickline.operators.lookups import build_date_filter
from wickline.operators.series import Series
from wickline.plans import (
    backtests,
    features,
    labels,
    monitoring,
    scores,
    stages,
    trading,
)
from wickline.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        features.serving_features,
        features.rsi,
        labels.first_touch_exits,
        backtests.equity_curve,
    ],
)
def test_short_series_deduplication_and_windows_share_one_shuffle_and_sort(
    spark, awkward_dir, plan_of, job
):
    plan = plan_of(job(spark, awkward_dir))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_segment_boundary_rows_reuse_shuffle(cramped_spark, awkward_dir, plan_of):
    features_df = features.serving_features(cramped_spark, awkward_dir)
    features_df.toArrow()
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(symbol#\d+, _group", plan_of(features_df)
    )


@pytest.mark.parametrize(
    "job",
    [
        scores.threshold_curve,
        trading.scored_sweep,
        trading.rerun_backtests,
        backtests.leverage_sweep,
        backtests.trade_overlap,
        monitoring.live_signal_outcomes,
    ],
)
def test_grid_and_range_jobs_avoid_cross_joins_and_global_windows(
    spark, awkward_dir, plan_of, job
):
    plan = plan_of(job(spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    )


def test_poll_audit_reads_only_bar_timestamps(spark, awkward_dir, plan_of):
    plan = plan_of(monitoring.poll_audit(spark, awkward_dir), "formatted")
    assert "bars:array<struct<ts:timestamp>>" in plan


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_leverage_sweep_partitions_by_run_and_setting(
    request, session, awkward_dir, plan_of
):
    plan = plan_of(
        backtests.leverage_sweep(request.getfixturevalue(session), awkward_dir)
    )
    exchange_pattern = r"Exchange hashpartitioning\(run_id#\w+, setting#\w+, \d"
    assert re.search(rf"Sort .*\n(.*Project .*\n)*.*{exchange_pattern}", plan)


def test_workflow_shuffles_and_sorts_archive_once(
    spark, awkward_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(Series, "checkpointed", lambda series: series)
    plan = plan_of(
        stages.studied_bars(
            stages.read_archive_bars(spark, awkward_dir), Strategy()
        ).rows
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_batch_date_filter_is_pushed_down_to_scan(spark, awkward_dir, plan_of):
    date_filter = build_date_filter(
        make_input_df(
            spark, "candles", random_walk_candles("X", [0, *minute_timestamps(2)])
        )
    )
    plan = plan_of(
        read_table(spark, awkward_dir, "candles").where(date_filter), "formatted"
    )
    assert re.search(r"PushedFilters:.*Or\(And\(GreaterThanOrEqual\(ts", plan)
