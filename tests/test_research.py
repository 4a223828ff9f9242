"""Tests comparing the end-to-end jobs with each other and with SQL backtests of their scores."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.market import append_table_file, minute_timestamps, random_walk_candles
from tests.support import (
    FEW_TREES,
    roc_auc,
    assert_same_rows,
    to_pandas,
    log_loss,
    run_reference_sql,
)
from wickline import Grid, Strategy
from wickline.ml.classifier import FitResult
from wickline.ml.publishing import load_model
from wickline.ml.validation import loss_by_tree_count
from wickline.plans import models, research
from wickline.plans.features import feature_matrix


@pytest.fixture(scope="module")
def full_size(spark, supplied_dir, tmp_path_factory):
    """Run the jobs with default tree settings, concurrently since a small fit uses only one core."""
    out = tmp_path_factory.mktemp("workflow")
    min_max_grid = Grid(take_profits=(min(Grid.take_profits), max(Grid.take_profits)))
    job_options = {
        research.candles_to_metrics: {"output_dir": str(out)},
        research.parameter_sweep: {"grid": min_max_grid},
        models.tune_classifier: {},
        models.learning_curve: {"divisors": (48, 16, 4)},
        models.walk_forward_validation: {},
    }
    with ThreadPoolExecutor() as pool:
        futures = {
            job: pool.submit(job, spark, supplied_dir, **kwargs)
            for job, kwargs in job_options.items()
        }
    return out, {job: future.result() for job, future in futures.items()}


@pytest.fixture(scope="module")
def workflow(full_size):
    out, results = full_size
    return out, results[research.candles_to_metrics]


def test_min_and_max_take_profit_both_produce_trades(full_size):
    sweep_pdf = to_pandas(full_size[1][research.parameter_sweep])
    assert (sweep_pdf.groupby("take_profit").total_trades.sum() > 0).tolist() == [
        True,
        True,
    ]


def test_tuned_model_beats_baseline_at_full_size(full_size):
    (best,) = full_size[1][models.tune_classifier].where("selected").collect()
    assert best.val_log_loss < best.baseline_loss


def test_large_folds_meet_minimum_auc_at_full_size(full_size):
    scores_pdf = to_pandas(
        full_size[1][models.walk_forward_validation].where("train_rows >= 5000")
    )
    assert min(roc_auc(fold_pdf) for _, fold_pdf in scores_pdf.groupby("fold")) >= 0.6


def test_small_training_sets_produce_usable_models(full_size):
    for train_size, scores_pdf in to_pandas(
        full_size[1][models.learning_curve]
    ).groupby("train_rows"):
        train_pdf, val_pdf = (
            scores_pdf[scores_pdf.split == name] for name in ("train", "val")
        )
        assert roc_auc(train_pdf) >= 0.65 and val_pdf.prob.nunique() >= 20
        assert train_size < 2000 or roc_auc(val_pdf) >= 0.6


@pytest.mark.parametrize(
    ("job", "table"), [("trade_ledger", "ledger"), ("leveraged_ledger",) * 2]
)
def test_ledgers_use_test_split_scores(
    spark, workflow, supplied_dir, tmp_path, job, table
):
    out, _ = workflow
    scores_df = spark.read.parquet(str(out / "held_out_scores")).where("split = 'test'")
    scores_df.select("symbol", "ts", "prob").write.parquet(
        str(tmp_path / "model_scores.parquet")
    )
    shutil.copy(f"{supplied_dir}/candles.parquet", tmp_path)
    assert_same_rows(
        spark.read.parquet(str(out / table)), run_reference_sql(job, tmp_path)
    )


def test_workflow_stores_every_stage_and_win_rate_beats_base_rate(spark, workflow):
    out, metrics_df = workflow
    assert {"features", "labeled", "splits", "model"} < {
        path.name for path in out.iterdir()
    }
    test_df = spark.read.parquet(str(out / "splits/split=test"))
    row_count, base_rate = test_df.selectExpr("count(*)", "avg(label)").first()
    metrics_pdf = to_pandas(metrics_df)
    assert metrics_pdf.test_rows.sum() == 2 * row_count
    assert (
        metrics_pdf.win_rate * metrics_pdf.total_trades
    ).sum() > base_rate * metrics_pdf.total_trades.sum()


def test_classifier_outperforms_baseline_and_first_tree(spark, workflow):
    out, _ = workflow
    splits_df = spark.read.parquet(str(out / "splits"))
    train_counts = (
        splits_df.where("split = 'train'").selectExpr("count(*)", "sum(label)").first()
    )
    fit = FitResult(load_model(spark, str(out / "model")), *train_counts)
    scores_by_split = dict(
        list(
            to_pandas(spark.read.parquet(str(out / "held_out_scores"))).groupby("split")
        )
    )
    for split_pdf in scores_by_split.values():
        assert roc_auc(split_pdf) >= 0.6
        assert log_loss(split_pdf.label, split_pdf.prob) < log_loss(
            split_pdf.label, fit.positive_share
        )
    losses = loss_by_tree_count(fit, splits_df.where("split = 'val'")).collect()
    val_pdf = scores_by_split["val"]
    assert [row.round_no for row in losses] == list(range(1, 301))
    assert (
        losses[0].log_loss
        > losses[-1].log_loss
        == pytest.approx(log_loss(val_pdf.label, val_pdf.prob))
    )
    assert losses[0][2:] == (
        len(val_pdf),
        pytest.approx(log_loss(val_pdf.label, fit.positive_share)),
    )


def test_sweep_point_matches_single_workflow_run(
    spark, cramped_spark, awkward_dir, tmp_path
):
    grid = Grid(take_profits=(0.001, 0.0023), thresholds=(0.4, 0.6))
    sweep_df = research.parameter_sweep(
        cramped_spark, awkward_dir, str(tmp_path), grid, boosting=FEW_TREES
    )
    strategy = Strategy(take_profit=0.001, threshold=0.6)
    single_run_df = research.candles_to_metrics(
        spark, awkward_dir, strategy=strategy, boosting=FEW_TREES
    )
    grid_point_df = sweep_df.where(
        "take_profit = 0.001 AND threshold = 0.6 AND test_rows > 0"
    )
    assert not single_run_df.where("total_trades > 0").isEmpty()
    assert_same_rows(grid_point_df.select(single_run_df.columns), single_run_df)
    assert (
        sweep_df.count()
        == 8 * run_reference_sql("symbol_performance", awkward_dir).num_rows
    )
    history_df = spark.read.parquet(str(tmp_path / "retrained_history"))
    assert_same_rows(history_df.select(sweep_df.columns), sweep_df)


def test_sweep_can_start_from_stored_features(spark, awkward_dir, tmp_path):
    options = {
        "grid": Grid(take_profits=(0.001,), thresholds=(0.4,)),
        "boosting": FEW_TREES,
    }
    feature_matrix(spark, awkward_dir, str(tmp_path))
    path = f"{tmp_path}/features"
    resumed_df = research.parameter_sweep(
        spark, awkward_dir, features_path=path, **options
    )
    assert_same_rows(
        resumed_df, research.parameter_sweep(spark, awkward_dir, **options)
    )


def test_workflow_can_ingest_candle_pages_alongside_archive(spark, tmp_path):
    entries = [
        [ts // 1000, *values]
        for _, ts, *values in random_walk_candles("paged", minute_timestamps(200))
    ]
    append_table_file(tmp_path, "candle_pages", [(1, "paged", 0, 0, str(entries))])
    input_dir = append_table_file(
        tmp_path, "candles", random_walk_candles("held", minute_timestamps(200))
    )
    metrics_df = research.candles_to_metrics(
        spark, input_dir, boosting=FEW_TREES, ingest_pages=True
    )
    assert {row.symbol for row in metrics_df.collect()} == {"held", "paged"}
