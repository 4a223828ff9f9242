"""Labels and trades computed in a shared Arrow kernel pass must match Spark window results."""

from dataclasses import replace

import pytest

from wickline import Strategy
from wickline.operators import labels
from wickline.operators.features import with_features
from wickline.operators.series import Series
from wickline.plans import stages
from wickline.schemas import BAR_KEY


@pytest.mark.parametrize("build", [stages.studied_bars, stages.decided_features])
def test_outcomes_and_features_use_one_map_in_arrow_and_no_lead(
    spark, awkward_dir, monkeypatch, capsys, build
):
    monkeypatch.setattr(Series, "checkpointed", lambda series: series)
    build(stages.read_archive_bars(spark, awkward_dir), Strategy()).rows.explain()
    plan = capsys.readouterr().out
    assert (plan.count("MapInArrow"), plan.count("lead(")) == (1, 0)


@pytest.mark.parametrize(
    ("batch_rows", "strategy"),
    [
        (7, Strategy(max_hold=9)),
        (97, Strategy()),
        (10_000, Strategy(0.0, 0.0, max_hold=1)),
    ],
    ids=["batches_shorter_than_a_trade", "several_batches", "barriers_at_the_close"],
)
def test_batched_outcomes_match_window_functions(
    spark, awkward_dir, batch_rows, strategy
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    bars = stages.read_archive_bars(session, awkward_dir)
    batched = [labels.first_touches(strategy), labels.trade_outcomes(strategy)]
    windowed = [replace(op, batched=None) for op in batched]
    actual_df, expected_df = (
        bars.rolling(*ops, with_features()).rows for ops in (batched, windowed)
    )
    assert actual_df.schema == expected_df.schema
    assert (
        actual_df.orderBy(*BAR_KEY).toArrow() == expected_df.orderBy(*BAR_KEY).toArrow()
    )
