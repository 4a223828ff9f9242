"""Tests for using one job's persisted output as the input to a downstream job."""

import math
import re
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.market import (
    to_arrow_table,
    append_table_file,
    minute_timestamps,
    random_walk_candles,
)
from tests.support import (
    FEW_TREES,
    assert_same_rows,
    to_pandas,
    run_reference_sql,
    run_until_commit,
)
from wickline import Strategy
from wickline.ml import classifier
from wickline.operators.metrics import EMPTY_LEDGER_METRICS, METRICS
from wickline.plans import backtests, features, labels, models, research, trading
from wickline.sources.tables import SchemaError, read_table


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def no_fitting(monkeypatch):
    return lambda: monkeypatch.delattr(classifier, "fit_classifier")


def write_symbol_file(directory, name: str, bars: list[tuple], unit: str = "us") -> str:
    table = to_arrow_table("candles", bars).drop_columns("symbol")
    path = directory / f"{name} 100%.parquet"
    timestamps = table["ts"].cast(pa.timestamp(unit, "UTC"))
    pq.write_table(table.set_column(0, "timestamp", timestamps), path)
    return str(path)


def test_saved_model_is_reused_for_scoring_trading_and_latest_backtest(
    spark, supplied_dir, trained_dir, out, no_fitting
):
    no_fitting()
    models.score_rows(spark, supplied_dir, out, model_path=f"{trained_dir}/model")
    trading.trade_ledger(spark, supplied_dir, out, scores_path=f"{out}/scores")
    trading.record_runs(
        spark, supplied_dir, out, datetime(2100, 1, 1), scores_path=f"{out}/scores"
    )
    columns = ("symbol", "total_trades", "win_rate")
    latest_df = backtests.latest_backtest(spark, out).where(
        "written_at > '2099' AND total_trades > 0"
    )
    assert not latest_df.isEmpty()
    report_df = spark.read.parquet(f"{out}/reports/ledger")
    assert_same_rows(latest_df.select(*columns), report_df.select(*columns))


def test_saved_model_backtest_covers_full_test_period(
    spark, supplied_dir, trained_dir, tmp_path, out, no_fitting
):
    no_fitting()
    models.saved_model_backtest(
        spark,
        supplied_dir,
        out,
        f"{trained_dir}/model",
        strategy=Strategy(threshold=1.0),
    )
    assert spark.read.parquet(f"{out}/leveraged_ledger").isEmpty()
    result_df = models.saved_model_backtest(
        spark, supplied_dir, out, scores_path=f"{out}/scores"
    )
    test_splits_df = spark.read.parquet(f"{trained_dir}/reports/split_sizes").where(
        "split = 'test'"
    )
    scores_df = spark.read.parquet(f"{out}/scores")
    test_scores_df = (
        scores_df.join(test_splits_df, "symbol")
        .where("ts >= first_ts")
        .select(scores_df.columns)
    )
    assert_same_rows(result_df.select(test_scores_df.columns), test_scores_df)
    test_scores_df.write.parquet(f"{tmp_path}/model_scores.parquet")
    (tmp_path / "candles.parquet").symlink_to(f"{supplied_dir}/candles.parquet")
    ledger_cols = ["symbol", "entry_time", *result_df.columns[-6:]]
    trades_df = result_df.where("traded").withColumnRenamed("ts", "entry_time")
    assert_same_rows(
        trades_df.select(ledger_cols),
        run_reference_sql("trade_ledger", tmp_path).select(ledger_cols),
    )
    assert {row.label for row in trades_df.collect()} == {-1, 0, 1}
    assert result_df.where("NOT traded").dropna("all", subset=ledger_cols[2:]).isEmpty()


def test_resume_reuses_upstream_stages_and_overwrites_downstream_stages(
    spark, awkward_dir, tmp_path, out, no_fitting
):
    options = {
        "strategy": Strategy(take_profit=0.001, threshold=0.5),
        "boosting": FEW_TREES,
    }
    with pytest.raises(FileNotFoundError, match=re.escape(f"{out}/features")):
        research.resume_from_stage(spark, awkward_dir, out)
    features.feature_matrix(spark, awkward_dir, out)
    labels.labeled_features(spark, awkward_dir, out, features_path=f"{out}/features")
    training_df = labels.training_set(
        spark, "unused", out, labeled_path=f"{out}/labeled"
    )
    assert_same_rows(training_df, run_reference_sql("training_set", awkward_dir))
    feature_files = set((tmp_path / "out/features").iterdir())
    resumed = research.resume_from_stage(spark, awkward_dir, out, **options).toArrow()
    full_run_pdf = to_pandas(
        research.candles_to_metrics(spark, awkward_dir, f"{out}2", **options)
    )
    assert set((tmp_path / "out/features").iterdir()) == feature_files
    for name in ("features", "labeled", "splits", "ledger", "leveraged_ledger"):
        assert_same_rows(
            *(spark.read.parquet(f"{root}/{name}") for root in (out, f"{out}2"))
        )
    joined_pdf = resumed.to_pandas().merge(
        full_run_pdf[full_run_pdf.leverage == 3], on="symbol"
    )
    assert (
        joined_pdf.total_trades_x.tolist() == joined_pdf.total_trades_y.tolist()
        and joined_pdf.wins.any()
    )
    assert joined_pdf.test_rows_x.tolist() == joined_pdf.test_rows_y.tolist()
    assert joined_pdf.leveraged_equity.tolist() == pytest.approx(
        joined_pdf.final_equity_y.tolist()
    )
    no_fitting()
    rerun_df = research.resume_from_stage(spark, awkward_dir, out, "trading", **options)
    assert_same_rows(rerun_df, resumed)
    assert (
        spark.read.parquet(f"{out}/reports/validation_loss").count() == FEW_TREES.trees
    )


def test_record_runs_is_idempotent_and_atomic(spark, awkward_dir, out, monkeypatch):
    trading.record_runs(spark, awkward_dir, out)
    later_time = datetime(2030, 1, 1)
    run_until_commit(
        monkeypatch, trading.record_runs, spark, awkward_dir, out, later_time
    )
    report_df = trading.record_runs(spark, awkward_dir, out).checkpoint()
    unleveraged_df = report_df.where("mode = 'No Leverage'")
    expected = run_reference_sql("symbol_performance", awkward_dir)
    assert_same_rows(unleveraged_df.select("symbol", *METRICS), expected)
    assert set(report_df.select("latest", "leverage_used").collect()) == {
        (False, 1),
        (True, 3),
    }
    added_counts = {
        "backtest_runs": 2 * len(expected),
        "trade_log": to_pandas(report_df).total_trades.sum(),
    }
    for name, added_count in added_counts.items():
        original_df, stored_df = (
            read_table(spark, root, name) for root in (awkward_dir, out)
        )
        assert original_df.subtract(stored_df).isEmpty()
        assert (
            stored_df.select(stored_df[0]).distinct().count()
            == original_df.distinct().count() + added_count
        )
        assert stored_df.count() == original_df.distinct().count() + added_count
        assert report_df.join(original_df, "run_id").isEmpty()


def test_different_fees_or_scores_create_distinct_runs(spark, tmp_path, out):
    bars = random_walk_candles("X", minute_timestamps(400))
    for name in ("backtest_runs", "trade_log"):
        append_table_file(tmp_path, name, [])
    append_table_file(tmp_path, "model_scores", [(*bar[:2], 0.9) for bar in bars])
    partial_scores_dir = append_table_file(
        tmp_path / "fewer", "model_scores", [(*bar[:2], 0.9) for bar in bars[:200]]
    )
    input_dir = append_table_file(tmp_path, "candles", bars)
    run_ids = set()
    overrides = {"strategy": Strategy(fee=0.001)}, {
        "scores_path": f"{partial_scores_dir}/model_scores.parquet"
    }
    for options in ({}, *overrides):
        report_df = trading.record_runs(spark, input_dir, out, **options).checkpoint()
        unleveraged_df = report_df.where("mode = 'No Leverage'").select(
            "symbol", *METRICS
        )
        assert_same_rows(
            unleveraged_df, trading.symbol_performance(spark, input_dir, **options)
        )
        run_ids |= {row.run_id for row in report_df.collect()}
    assert len(run_ids) == read_table(spark, out, "backtest_runs").count() == 6


def test_reports_accept_any_ledger_with_pnl_and_sort_key(
    cramped_spark, awkward_dir, tmp_path
):
    spark, ledger_dir = cramped_spark, str(tmp_path)
    backtests.slippage_backtest(spark, awkward_dir, ledger_dir)
    metrics_df = backtests.backtest_metrics(
        spark, "unused", f"{ledger_dir}/repriced_ledger"
    )
    report_df = spark.read.parquet(f"{ledger_dir}/reports/repriced_ledger")
    assert_same_rows(metrics_df.select(report_df.columns), report_df)
    entry_times = pa.array([0] * 400 + [1, 1], pa.timestamp("us"))
    minimal_ledger = pa.table(
        {"entry_time": entry_times, "pnl": [0.0] * 400 + [1.0, -0.5]}
    )
    pq.write_table(minimal_ledger, tmp_path / "bare")
    pq.write_table(minimal_ledger.slice(0, 0), tmp_path / "empty")
    ledger_with_ids = pa.table({"trade_id": [1], "pnl": [0.5], "leverage": [4]})
    pq.write_table(ledger_with_ids, tmp_path / "numbered")
    result_df = backtests.ledger_file_report(
        spark, ledger_dir, ("bare", "empty", "numbered"), (), 2
    )
    assert sorted(result_df.collect()) == [
        ("bare", "all", 402, 1 / 402, 2, 0.5 / 402, 1, -0.5, 2),
        ("empty", "all", *EMPTY_LEDGER_METRICS.values(), 2),
        ("numbered", "all", 1, 1, math.inf, 0.5, 1.5, 0, 4),
    ]
    pq.write_table(minimal_ledger.select(["pnl"]), tmp_path / "unordered")
    with pytest.raises(SchemaError, match="entry_time or trade_id"):
        backtests.ledger_file_report(spark, ledger_dir, ("unordered",))
