"""Tests for classifier performance on held-out data and for invariants of the results."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.market import append_table_file, minute_timestamps, random_walk_candles
from tests.support import (
    FEW_TREES,
    roc_auc,
    assert_same_rows,
    data_dir,
    to_pandas,
    log_loss,
    run_reference_sql,
)
from wickline import Boosting, Strategy
from wickline.ml import classifier, validation
from wickline.ml.classifier import fit_classifier, with_probability
from wickline.ml.publishing import load_model
from wickline.plans import features, live, models, research
from wickline.schemas import FEATURES
from wickline.sources.provenance import StaleStageError
from wickline.sources.tables import read_table


@pytest.fixture(scope="module")
def split_rows(spark, trained_dir):
    return spark.read.parquet(f"{trained_dir}/splits")


@pytest.fixture(scope="module")
def held_out(spark, trained_dir):
    return spark.read.parquet(f"{trained_dir}/held_out_scores")


def test_training_saves_feature_order_and_reports(spark, trained_dir, held_out):
    assert load_model(spark, f"{trained_dir}/model").stages[0].getInputCols() == list(
        FEATURES
    )
    for name, expected_count in (
        ("precision_recall", 2),
        ("val_histogram", 6),
        ("test_classes", 5),
    ):
        assert (
            spark.read.parquet(f"{trained_dir}/reports/{name}").count()
            == expected_count
        )
    assert held_out.where(
        "predicted != int(prob >= 0.5) OR prob NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_training_is_independent_of_held_out_labels_and_row_order(
    spark, split_rows, held_out, tmp_path
):
    flipped_df = split_rows.withColumn(
        "label", F.expr("if(split = 'train', label, 1 - label)")
    )
    flipped_df.repartition(3).write.parquet(str(tmp_path / "flipped"))
    rescored_df = models.train_classifier(
        spark, "unused", boosting=FEW_TREES, splits_path=str(tmp_path / "flipped")
    )
    assert_same_rows(rescored_df.drop("label"), held_out.drop("label"))


def test_training_is_independent_of_core_count(split_rows, monkeypatch):
    monkeypatch.setattr(classifier, "_TASK_ROWS", 4000)
    scored_dfs = []
    for cores in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        scored_dfs.append(
            with_probability(fit_classifier(split_rows, FEW_TREES).model, split_rows)
        )
    assert_same_rows(*scored_dfs)


def test_training_with_row_limit_scores_all_held_out_rows(
    spark, trained_dir, held_out, tmp_path
):
    capped_boosting = Boosting(trees=1, row_share=1, max_train_rows=2000)
    scored_df = models.train_classifier(
        spark,
        "unused",
        str(tmp_path),
        boosting=capped_boosting,
        splits_path=f"{trained_dir}/splits",
    )
    assert_same_rows(
        scored_df.drop("prob", "predicted"), held_out.drop("prob", "predicted")
    )
    nodes_df = spark.read.parquet(f"{tmp_path}/model/version=0/stages/1_*/data")
    assert nodes_df.selectExpr("max(nodeData.rawCount)").first()[0] == pytest.approx(
        2000, rel=0.1
    )


def test_stale_model_is_never_served(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path)
    unreachable_tp_strategy = Strategy(take_profit=1000.0)
    assert not models.latest_signal(
        spark, awkward_dir, output_dir, boosting=FEW_TREES
    ).isEmpty()
    with pytest.raises(StaleStageError, match="take_profit"):
        models.latest_signal(
            spark, awkward_dir, output_dir, strategy=unreachable_tp_strategy
        )
    with pytest.raises(StaleStageError, match="trees"):
        models.latest_signal(spark, awkward_dir, output_dir, boosting=Boosting(trees=6))
    models.model_roundtrip(spark, awkward_dir, output_dir, unreachable_tp_strategy)
    assert models.latest_signal(
        spark, awkward_dir, output_dir, strategy=unreachable_tp_strategy
    ).isEmpty()
    assert models.latest_signal(
        spark, awkward_dir, model_path=f"{output_dir}/model"
    ).isEmpty()


def test_loss_curve_ends_at_final_model_loss(
    spark, supplied_dir, trained_dir, held_out
):
    paths = {
        "model_path": f"{trained_dir}/model",
        "splits_path": f"{trained_dir}/splits",
    }
    loss_curve_df = models.validation_logloss(spark, "unused", **paths)
    assert_same_rows(
        loss_curve_df,
        models.validation_logloss(spark, supplied_dir, boosting=FEW_TREES),
    )
    val_pdf = to_pandas(held_out.where("split = 'val'"))
    rounds = loss_curve_df.collect()
    assert [row.round_no for row in rounds] == [1, 2, 3, 4, 5]
    assert rounds[-1][1:3] == (
        pytest.approx(log_loss(val_pdf.label, val_pdf.prob)),
        len(val_pdf),
    )


def test_saved_model_ranks_all_features(spark, trained_dir):
    importance_pdf = to_pandas(models.feature_importance(spark, "unused", trained_dir))
    assert sorted(importance_pdf.feature) == sorted(FEATURES)
    assert importance_pdf.importance_rank.tolist() == list(range(1, 17))
    assert (
        importance_pdf.importance.is_monotonic_decreasing
        and importance_pdf.importance[0] > 1 / 16
    )


def test_model_roundtrip_replaces_previous_model_and_preserves_scores(
    spark, awkward_dir, tmp_path
):
    for boosting in (replace(FEW_TREES, trees=1), FEW_TREES):
        roundtrip_pdf = to_pandas(
            models.model_roundtrip(spark, awkward_dir, str(tmp_path), boosting=boosting)
        )
        assert roundtrip_pdf.prob_fitted.nunique() > 1
        assert roundtrip_pdf.prob_fitted.tolist() == roundtrip_pdf.prob_loaded.tolist()


@pytest.mark.parametrize(
    "job",
    [
        models.score_rows,
        models.saved_model_backtest,
        models.latest_signal,
        live.stream_scores,
        live.live_signal_log,
    ],
)
def test_missing_model_error_includes_path(spark, awkward_dir, tmp_path, job):
    with pytest.raises(FileNotFoundError, match=re.escape(f"{tmp_path}/absent")):
        job(spark, awkward_dir, model_path=f"{tmp_path}/absent")


def test_every_feature_row_is_scored_and_stored(
    spark, supplied_dir, trained_dir, held_out
):
    scored_df = models.score_rows(spark, supplied_dir, trained_dir)
    assert (
        scored_df.count() == run_reference_sql("feature_matrix", supplied_dir).num_rows
    )
    assert scored_df.where("(label = -1) != (split IS NULL)").isEmpty()
    assert_same_rows(
        scored_df.where("split != 'train'"), held_out.select(scored_df.columns)
    )
    assert_same_rows(
        spark.read.parquet(f"{trained_dir}/scores"), scored_df.drop("label", "split")
    )


def test_signal_uses_latest_complete_row(spark, awkward_dir, trained_dir, tmp_path):
    model_path = f"{trained_dir}/model"
    latest_df = features.latest_complete_row(spark, awkward_dir)
    scored_df = with_probability(load_model(spark, model_path), latest_df)
    max_prob_strategy = Strategy(threshold=scored_df.agg(F.max("prob")).first()[0])
    result_df = models.latest_signal(
        spark, awkward_dir, str(tmp_path), model_path, max_prob_strategy
    )
    signal = F.when(F.col("prob") == max_prob_strategy.threshold, "LONG").otherwise(
        "NO_TRADE"
    )
    prices_df = read_table(spark, awkward_dir, "candles").selectExpr(
        "symbol", "ts", "close AS price"
    )
    expected_df = scored_df.withColumn("signal", signal).join(
        prices_df.distinct(), ["symbol", "ts"]
    )
    assert_same_rows(
        result_df, expected_df.select("symbol", "ts", "price", "prob", "signal")
    )
    assert ("broken",) in spark.read.parquet(
        f"{tmp_path}/reports/symbols_without_signal"
    ).collect()


def test_feature_that_determines_label_has_highest_importance(spark, split_rows):
    relabeled_df = split_rows.withColumn("label", F.expr("int(rsi_9 > 50)"))
    importances = validation.rank_feature_importances(
        spark, fit_classifier(relabeled_df, FEW_TREES).model
    ).collect()
    assert (
        importances[0].feature,
        importances[0].importance_rank,
        len(importances),
    ) == ("rsi_9", 1, 16)
    assert sum(row.importance for row in importances) == pytest.approx(1)


def test_each_fold_is_trained_on_preceding_blocks(
    spark, supplied_dir, split_rows, tmp_path
):
    scored_df = models.walk_forward_validation(
        spark, supplied_dir, str(tmp_path), boosting=FEW_TREES
    )
    splits_pdf = to_pandas(split_rows).sort_values("ts")
    by_symbol = splits_pdf.groupby("symbol")
    splits_pdf["block"] = 5 * by_symbol.cumcount() // by_symbol.ts.transform("size")
    report_pdf = to_pandas(spark.read.parquet(f"{tmp_path}/reports/folds")).set_index(
        "fold"
    )
    assert sorted(report_pdf.index) == [1, 2, 3, 4]
    for fold, fold_pdf in to_pandas(scored_df).groupby("fold"):
        block_pdf = splits_pdf[splits_pdf.block == fold]
        assert (
            len(fold_pdf)
            == len(block_pdf)
            == len(fold_pdf.merge(block_pdf, on=["symbol", "ts", "label"]))
        )
        assert set(fold_pdf.train_rows) == {(splits_pdf.block < fold).sum()}
        assert roc_auc(fold_pdf) >= 0.6
        assert report_pdf.log_loss[fold] == pytest.approx(
            log_loss(fold_pdf.label, fold_pdf.prob)
        )


def test_learning_curve_trains_on_latest_rows_per_symbol(
    spark, supplied_dir, split_rows, tmp_path
):
    scored_pdf = to_pandas(
        models.learning_curve(spark, supplied_dir, str(tmp_path), boosting=FEW_TREES)
    )
    splits_pdf = to_pandas(split_rows).sort_values("ts")
    join_keys = ["symbol", "ts", "split", "label"]
    train_pdf = splits_pdf[splits_pdf.split == "train"]
    recency_rank = train_pdf.groupby("symbol").cumcount(ascending=False)
    report_pdf = to_pandas(spark.read.parquet(f"{tmp_path}/reports/learning_curve"))
    assert len(report_pdf) == 6 and not (tmp_path / "model").exists()
    for row in report_pdf.itertuples():
        latest_pdf = train_pdf[
            recency_rank
            < np.ceil(train_pdf.groupby("symbol").ts.transform("size") / row.divisor)
        ]
        expected_pdf = (
            latest_pdf
            if row.split == "train"
            else splits_pdf[splits_pdf.split == "val"]
        )
        actual_pdf = scored_pdf[
            (scored_pdf.divisor == row.divisor) & (scored_pdf.split == row.split)
        ]
        assert (
            len(actual_pdf)
            == len(expected_pdf)
            == len(actual_pdf.merge(expected_pdf, on=join_keys))
        )
        assert set(actual_pdf.train_rows) == {len(latest_pdf)}
        assert row.auc == pytest.approx(roc_auc(actual_pdf))
        assert row.log_loss == pytest.approx(
            log_loss(actual_pdf.label, actual_pdf.prob)
        )


def test_warns_when_model_predictions_are_constant(split_rows, caplog):
    fit_classifier(split_rows, Boosting(trees=1))
    assert not caplog.records
    fit_classifier(
        split_rows.withColumns(dict.fromkeys(FEATURES, F.lit(1))), Boosting(trees=1)
    )
    assert "scores every row alike" in caplog.text


def test_tuning_saves_model_with_lowest_loss(spark, supplied_dir, split_rows, tmp_path):
    trials = models.tune_classifier(
        spark, supplied_dir, str(tmp_path), boosting=FEW_TREES
    ).collect()
    (best_trial,) = (row for row in trials if row.selected)
    assert len(trials) == 4
    assert (
        best_trial.val_log_loss
        == min(row.val_log_loss for row in trials)
        < best_trial.baseline_loss
    )
    saved_model = load_model(spark, f"{tmp_path}/model")
    val_pdf = to_pandas(
        with_probability(saved_model, split_rows.where("split = 'val'"))
    )
    assert log_loss(val_pdf.label, val_pdf.prob) == pytest.approx(
        best_trial.val_log_loss
    )


def test_per_symbol_models_train_on_capped_samples(
    cramped_spark, supplied_dir, split_rows, tmp_path
):
    capped_boosting = replace(FEW_TREES, max_train_rows=800)
    result_df = models.per_symbol_models(
        cramped_spark, supplied_dir, str(tmp_path), boosting=capped_boosting
    )
    splits_pdf = to_pandas(split_rows)
    scored_pdf = to_pandas(result_df)
    label_stats_pdf = (
        splits_pdf[splits_pdf.split == "train"]
        .groupby("symbol")
        .label.agg(["size", "nunique"])
    )
    trainable_pdf = label_stats_pdf[label_stats_pdf["nunique"] == 2]
    assert (
        scored_pdf.groupby("symbol").train_rows.max().to_dict()
        == trainable_pdf["size"].to_dict()
    )
    assert (
        len(scored_pdf)
        == (
            splits_pdf.symbol.isin(trainable_pdf.index) & (splits_pdf.split != "train")
        ).sum()
    )
    assert roc_auc(scored_pdf) > 0.55
    saved_models_pdf = to_pandas(
        cramped_spark.read.parquet(f"{tmp_path}/symbol_models")
    )
    assert len(saved_models_pdf) == len(trainable_pdf)
    assert saved_models_pdf.sampled_rows.max() < 900 < saved_models_pdf.train_rows.max()


def test_per_symbol_models_reach_minimum_auc_given_enough_rows(spark):
    scored_pdf = to_pandas(models.per_symbol_models(spark, data_dir("sf0.1")))
    assert scored_pdf.groupby("symbol").train_rows.max().sum() >= 50_000
    assert roc_auc(scored_pdf) >= 0.6


def test_per_symbol_model_is_independent_of_other_symbols(spark, tmp_path):
    input_dir = append_table_file(
        tmp_path, "candles", random_walk_candles("X", minute_timestamps(500))
    )
    single_symbol_scores = models.per_symbol_models(
        spark, input_dir, boosting=FEW_TREES
    ).toArrow()
    *leading_bars, last_bar = random_walk_candles("one label", minute_timestamps(21))
    append_table_file(
        tmp_path,
        "candles",
        [
            *random_walk_candles("x", minute_timestamps(400)),
            *leading_bars,
            (*last_bar[:3], 1e6, *last_bar[4:]),
        ],
    )
    multi_symbol_df = models.per_symbol_models(
        spark, input_dir, str(tmp_path / "out"), boosting=FEW_TREES
    )
    assert_same_rows(multi_symbol_df.where("symbol = 'X'"), single_symbol_scores)
    unfitted_df = spark.read.parquet(str(tmp_path / "out/reports/unfitted_symbols"))
    assert unfitted_df.select("symbol").collect() == [("one label",)]


@pytest.mark.parametrize(
    "job",
    [
        models.train_classifier,
        models.model_roundtrip,
        models.score_rows,
        models.saved_model_backtest,
        models.latest_signal,
        models.validation_logloss,
        models.feature_importance,
        models.walk_forward_validation,
        models.learning_curve,
        models.tune_classifier,
        models.per_symbol_models,
        live.stream_scores,
        live.live_signal_log,
    ],
)
def test_single_class_training_data_returns_no_rows(spark, awkward_dir, job):
    assert (
        job(spark, awkward_dir, strategy=Strategy(take_profit=1000.0)).collect() == []
    )


@pytest.mark.parametrize("job", [research.candles_to_metrics, research.parameter_sweep])
def test_research_jobs_return_no_rows_for_empty_archive(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
