"""Tests for the batch jobs' stored outputs and their behaviour when rerun or interrupted."""

import shutil

import pytest
from pyspark.errors import PySparkException

from tests.market import (
    START,
    append_table_file,
    minute_timestamps,
    random_walk_candles,
)
from tests.support import assert_same_rows, run_reference_sql
from wickline import Grid, Strategy
from wickline.functions.clock import MINUTE
from wickline.operators import lookups
from wickline.operators.candles import candles_from_ticks
from wickline.operators.metrics import METRICS
from wickline.operators.splits import features_and_labels
from wickline.plans import backtests, features, labels, scores, trading
from wickline.schemas import FEATURES

ENTRY_KEY = ["symbol", "entry_time"]


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def counts(df, column: str) -> dict:
    return dict(df.groupBy(column).count().collect())


@pytest.mark.parametrize("job", [backtests.latest_backtest])
def test_result_is_unchanged_when_keys_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 1)
    assert_same_rows(
        job(spark, awkward_dir), run_reference_sql(job.__name__, awkward_dir)
    )


def test_aggregates_ticks_into_candles_with_ties_broken_by_id(spark):
    ticks = [
        (0, 2, 5.0),
        (0, 1, 4.0),
        (30, 0, 9.0),
        (59, 4, 6.0),
        (59, 3, 1.0),
        (60, 5, 7.0),
    ]
    ticks_df = spark.createDataFrame(
        ticks, "second int, tick_id int, price double"
    ).selectExpr(
        "'X' AS symbol",
        "timestamp_seconds(second) AS ts",
        "tick_id",
        "price",
        "2d AS quantity",
    )
    candles_df = candles_from_ticks(ticks_df, MINUTE).orderBy("ts").drop("symbol", "ts")
    assert candles_df.collect() == [(4, 9, 1, 6, 10), (7, 7, 7, 7, 2)]


def test_labelling_reads_stored_features_and_reports_counts(spark, awkward_dir, out):
    features_df = features.feature_matrix(spark, awkward_dir, out)
    assert spark.read.parquet(f"{out}/reports/feature_shape").first() == (
        features_df.count(),
        16,
    )
    labeled_df = labels.labeled_features(
        spark, awkward_dir, out, features_path=f"{out}/features"
    )
    report_rows = spark.read.parquet(f"{out}/reports/label_counts").collect()
    assert sum(row.rows_before for row in report_rows) == features_df.count()
    assert {row.label: row.rows_after for row in report_rows} == {
        -1: 0,
        **counts(labeled_df, "label"),
    }


def test_labelling_fails_on_features_from_different_archive(
    spark, awkward_dir, empty_dir, out
):
    features.feature_matrix(spark, awkward_dir, out)
    with pytest.raises(PySparkException, match="No bar for the feature row"):
        labels.labeled_features(spark, empty_dir, out, features_path=f"{out}/features")


def test_each_split_is_readable_as_features_and_labels(spark, awkward_dir, out):
    split_sizes = counts(labels.training_set(spark, awkward_dir, out), "split")
    features_df, labels_df = features_and_labels(
        spark.read.parquet(f"{out}/splits"), "val"
    )
    assert (features_df.columns[2:], labels_df.columns[2:]) == (
        list(FEATURES),
        ["label"],
    )
    assert features_df.join(labels_df, ["symbol", "ts"]).count() == split_sizes["val"]
    report_df = spark.read.parquet(f"{out}/reports/split_sizes")
    assert_same_rows(report_df, run_reference_sql("split_summary", awkward_dir))


def test_ledger_job_writes_reports_and_overwrites_even_when_empty(
    spark, awkward_dir, out
):
    expected_dtypes = trading.trade_ledger(spark, awkward_dir, out).dtypes
    performance_df = trading.symbol_performance(spark, awkward_dir).where(
        "total_trades > 0"
    )
    assert_same_rows(spark.read.parquet(f"{out}/reports/ledger"), performance_df)
    assert "unlisted" in counts(
        spark.read.parquet(f"{out}/reports/scores_without_bar"), "symbol"
    )
    assert trading.trade_ledger(
        spark, awkward_dir, out, Strategy(threshold=1.0)
    ).isEmpty()
    assert spark.read.parquet(f"{out}/ledger").dtypes == expected_dtypes


def test_repricing_reports_slippage_model_metrics(spark, awkward_dir, out):
    backtests.slippage_backtest(spark, awkward_dir, out)
    slippage_df = backtests.cost_model_comparison(spark, awkward_dir).where(
        "cost_model = 'slippage'"
    )
    report_df = spark.read.parquet(f"{out}/reports/repriced_ledger")
    assert_same_rows(report_df, slippage_df.select("run_id", *METRICS))


@pytest.mark.parametrize(
    ("job", "name", "leverage"),
    [
        (trading.trade_ledger, "ledger", 1.5),
        (trading.leveraged_ledger, "leveraged_ledger", 3),
    ],
)
def test_stored_ledger_can_be_evaluated_and_repriced(
    spark, awkward_dir, out, job, name, leverage
):
    trades_df = job(spark, awkward_dir, out)
    path = f"{out}/{name}"
    metrics_df = backtests.backtest_metrics(spark, awkward_dir, path, leverage_hint=1.5)
    report_df = spark.read.parquet(f"{out}/reports/{name}")
    assert_same_rows(
        metrics_df.select("symbol", *METRICS), report_df.select("symbol", *METRICS)
    )
    assert set(counts(metrics_df, "leverage_used")) == {leverage}
    repriced_df = backtests.slippage_backtest(spark, awkward_dir, out, ledger_path=path)
    joined_df = repriced_df.join(
        trades_df.select(*ENTRY_KEY, "gross_return"), ENTRY_KEY
    )
    assert joined_df.where("pnl < gross_return - 0.001").count() == trades_df.count()


def test_history_is_appended_on_each_run_and_exported(spark, tmp_path, out):
    bars = random_walk_candles("X", minute_timestamps(400))
    append_table_file(tmp_path, "candles", bars)
    input_dir = append_table_file(
        tmp_path, "model_scores", [(*bar[:2], 0.9) for bar in bars]
    )
    grid = Grid(take_profits=(0.002,), thresholds=(0.5,), leverage=2)
    trading.results_history(spark, input_dir, out, grid, coarse_first=False)
    history_df = trading.results_history(
        spark, input_dir, out, grid, coarse_first=False
    )
    assert counts(history_df.where("total_trades > 0"), "sweep_no") == {1: 2, 2: 2}
    exported_df = spark.read.csv(
        f"{out}/sweep_history_csv", history_df.schema, header=True
    )
    assert_same_rows(exported_df, history_df)


def test_quarantines_invalid_runs_and_reruns_valid_ones(spark, tmp_path, out):
    append_table_file(tmp_path, "candles", random_walk_candles("X", [START]))
    append_table_file(tmp_path, "model_scores", [])
    runs = [
        (n, "X", "With Leverage", None, None, n, None, None, 0, None) for n in (0, 2)
    ]
    rerun_df = trading.rerun_backtests(
        spark, append_table_file(tmp_path, "backtest_runs", runs), out
    )
    assert rerun_df.select("run_id", "total_trades", "final_equity").collect() == [
        (2, 0, 1)
    ]
    rejected_df = spark.read.parquet(f"{out}/quarantine/backtest_runs")
    assert rejected_df.select("run_id", "problem").collect() == [(0, "leverage")]


@pytest.mark.parametrize("prob", [0.5, None])
def test_strict_mode_fails_only_on_score_without_matching_bar(spark, tmp_path, prob):
    append_table_file(tmp_path, "candles", random_walk_candles("X", [START]))
    input_dir = append_table_file(tmp_path, "model_scores", [("X", START, 7.0)])
    assert counts(scores.unmatched_scores(spark, input_dir, strict=True), "reason") == {
        "bad_prob": 1
    }
    append_table_file(tmp_path, "model_scores", [("Y", START, prob)])
    with pytest.raises(LookupError, match="score of Y"):
        scores.unmatched_scores(spark, input_dir, strict=True)
