"""Tests for option validation and running jobs from the command line."""

import math

import pytest

from tests.market import append_table_file, minute_timestamps, random_walk_candles
from wickline import Boosting, Grid, Sizing, Strategy
from wickline.cli import discover_jobs, main
from wickline.plans.backtests import leverage_sweep


@pytest.mark.parametrize(
    ("group", "name", "value"),
    [
        (Sizing, "leverage", 0),
        (Sizing, "initial_capital", -1),
        (Sizing, "capital_fraction", 1.01),
        (Sizing, "capital_fraction", math.nan),
        (Strategy, "take_profit", math.inf),
        (Strategy, "max_hold", 0),
        (Grid, "leverage", -3),
        (Grid, "thresholds", ()),
        (Grid, "take_profits", (0.002, 0.002)),
        (Boosting, "trees", 0),
    ],
)
def test_validation_error_names_the_invalid_option(group, name, value):
    with pytest.raises(ValueError, match=name):
        group(**{name: value})


def test_rejects_invalid_options_before_reading_tables(spark):
    with pytest.raises(ValueError, match="leverage"):
        main(["candles_to_metrics", "nowhere", "--leverage", "0"])
    with pytest.raises(ValueError, match="capital_fraction"):
        leverage_sweep(spark, "nowhere", capital_fractions=(2.0,))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_flags_to_job_and_saves_result(spark, tmp_path):
    input_dir = append_table_file(
        tmp_path, "candles", random_walk_candles("X", minute_timestamps(30))
    )
    output_path = str(tmp_path / "result")
    flags = ["--take-profits", "5", "7", "--stop-loss", "1", "--save-as", output_path]
    main(["label_sweep", input_dir, *flags])
    expected = [("X", 5, 0, 0, 11, None), ("X", 7, 0, 0, 11, None)]
    assert sorted(spark.read.parquet(output_path).collect()) == expected


@pytest.mark.parametrize(("job", "shown"), [("backtest_metrics", "|0.333 ")])
def test_results_are_shown_with_rounded_metrics(spark, tmp_path, capsys, job, shown):
    append_table_file(
        tmp_path, "candles", random_walk_candles("X", minute_timestamps(3))
    )
    append_table_file(
        tmp_path, "backtest_runs", [(1, "X", "No Leverage", *[None] * 5, 0, None)]
    )
    trades = [(i, 1, i, i, 1, 1, "tp", pnl, None) for i, pnl in enumerate((0.1, 0, 0))]
    main([job, append_table_file(tmp_path, "trade_log", trades)])
    assert shown in capsys.readouterr().out
