"""Tests that a stage cannot be reused with settings other than those it was built with."""

import os
import shutil

import pytest
from pyspark.ml import PipelineModel

from tests.support import (
    FEW_TREES,
    assert_same_rows,
    get_data_file_mtimes,
    run_reference_sql,
)
from wickline import Boosting, Strategy
from wickline.ml.publishing import load_model, find_published_folder, save_model
from wickline.plans import features, labels, models, research, scores, stages, trading
from wickline.sources import folders
from wickline.sources.provenance import Provenance, StaleStageError
from wickline.sources.workspace import Workspace

OTHER_STRATEGY = Strategy(take_profit=0.0016)
MISMATCH_MESSAGE = "take_profit 0.0023 instead of 0.0016"


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("workflow")
    research.candles_to_metrics(spark, awkward_dir, str(output_dir), boosting=FEW_TREES)
    return output_dir


@pytest.fixture
def out(finished, tmp_path):
    return str(shutil.copytree(finished, tmp_path / "copy"))


@pytest.mark.parametrize("start_at", ["splitting", "training", "trading"])
def test_resume_with_changed_label_settings_fails_before_writing(
    spark, awkward_dir, out, start_at
):
    mtimes = get_data_file_mtimes(out)
    with pytest.raises(
        StaleStageError, match=f"labelling stage at {out}/labeled .* {MISMATCH_MESSAGE}"
    ):
        research.resume_from_stage(spark, awkward_dir, out, start_at, OTHER_STRATEGY)
    assert get_data_file_mtimes(out) == mtimes


def test_trading_rejects_model_with_different_tree_count(spark, awkward_dir, out):
    with pytest.raises(StaleStageError, match="training stage .* trees 5 instead of 7"):
        research.resume_from_stage(
            spark, awkward_dir, out, "trading", boosting=Boosting(trees=7)
        )


def test_stage_is_stale_after_upstream_is_rebuilt(spark, awkward_dir, out):
    def assert_stale(start_at: str, stage: str, upstream: str) -> None:
        with pytest.raises(
            StaleStageError, match=f"{stage} stage .* stored {upstream} stage"
        ):
            research.resume_from_stage(spark, awkward_dir, out, start_at)

    labels.training_set(spark, "unused", out, labeled_path=f"{out}/labeled")
    assert_stale("trading", "training", "splitting")
    labels.labeled_features(spark, awkward_dir, out, features_path=f"{out}/features")
    assert_stale("training", "splitting", "labelling")
    features.feature_matrix(spark, awkward_dir, out)
    assert_stale("splitting", "labelling", "features")


def test_update_starts_at_first_stale_stage(spark, awkward_dir, out):
    def get_start(
        folder=out, strategy=Strategy(), boosting=FEW_TREES, with_pages=False
    ) -> str:
        archive = stages.snapshot_archive_provenance(spark, awkward_dir, with_pages)
        return stages.find_first_stale_stage(
            Workspace(spark, folder), archive, strategy, boosting
        )[0]

    assert get_start() == get_start(strategy=Strategy(threshold=0.5)) == "trading"
    assert get_start(boosting=Boosting(trees=7)) == "training"
    assert get_start(strategy=OTHER_STRATEGY) == "labelling"
    assert get_start(with_pages=True) == get_start(f"{out}/unused") == "features"
    os.remove(f"{out}/splits/_provenance.json")
    assert get_start() == "splitting"


def test_update_rebuilds_for_new_archive_and_is_idempotent(
    spark, awkward_dir, out, tmp_path
):
    def run_update():
        sizes = research.update_research(
            spark, str(tmp_path), out, boosting=FEW_TREES
        ).toArrow()
        mtimes = [
            get_data_file_mtimes(f"{out}/{folder}")
            for folder in stages.STAGE_FOLDERS.values()
        ]
        return (
            spark.read.parquet(f"{out}/reports/update").first().start_at,
            sizes,
            mtimes,
        )

    (tmp_path / "candles.parquet").mkdir()
    shutil.copy(
        f"{awkward_dir}/candles.parquet/part-0.parquet", tmp_path / "candles.parquet"
    )
    start_stage, sizes, mtimes = run_update()
    assert start_stage == "features" and find_published_folder(
        spark, f"{out}/model"
    ).endswith("version=1")
    for folder, job in (
        ("features", "feature_matrix"),
        ("labeled", "labeled_features"),
    ):
        expected = run_reference_sql(job, tmp_path)
        stored_df = spark.read.parquet(f"{out}/{folder}").select(*expected.column_names)
        assert expected.num_rows
        assert_same_rows(stored_df, expected)
    start_stage, rerun_sizes, rerun_mtimes = run_update()
    assert (start_stage, rerun_mtimes) == ("trading", mtimes)
    assert_same_rows(rerun_sizes, sizes)


def test_resume_rejects_incomplete_stage(spark, awkward_dir, out, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Provenance, "save")
        research.resume_from_stage(spark, awkward_dir, out, "labelling", OTHER_STRATEGY)
    with pytest.raises(StaleStageError, match="labelling stage .* was not completed"):
        research.resume_from_stage(spark, awkward_dir, out, "splitting")


@pytest.mark.parametrize(
    ("job", "option", "stored", "stage"),
    [
        (labels.training_set, "labeled_path", "labeled", "labelling"),
        (models.train_classifier, "splits_path", "splits", "splitting"),
        (models.validation_logloss, "splits_path", "splits", "splitting"),
        (models.score_rows, "model_path", "model", "training"),
        (models.saved_model_backtest, "model_path", "model", "training"),
    ],
)
def test_validates_stage_passed_by_path(
    spark, awkward_dir, finished, job, option, stored, stage
):
    with pytest.raises(StaleStageError, match=f"{stage} stage .* {MISMATCH_MESSAGE}"):
        job(
            spark,
            awkward_dir,
            strategy=OTHER_STRATEGY,
            **{option: f"{finished}/{stored}"},
        )


@pytest.mark.parametrize(
    "step", [(PipelineModel, "save"), (Provenance, "save"), (folders, "move")]
)
def test_interrupted_publish_preserves_previous_model_and_settings(
    spark, out, monkeypatch, step
):
    def simulate_failure(*_):
        raise RuntimeError("stopped on purpose")

    model_path = f"{out}/model"
    new_model = PipelineModel(load_model(spark, model_path).stages[:1])
    provenance = Provenance("training", OTHER_STRATEGY.labelling)
    for target_path in (model_path, f"{out}/first"):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="on purpose"
        ):
            patch.setattr(*step, simulate_failure)
            save_model(spark, new_model, target_path, provenance)
    assert len(load_model(spark, model_path, Strategy().labelling).stages) == 2
    with pytest.raises(FileNotFoundError, match=f"{out}/first"):
        load_model(spark, f"{out}/first")
    old_version_path = find_published_folder(spark, model_path)
    save_model(spark, new_model, model_path, provenance)
    assert len(load_model(spark, model_path, OTHER_STRATEGY.labelling).stages) == 1
    assert len(load_model(spark, old_version_path, Strategy().labelling).stages) == 2


def test_saved_calibration_applies_to_new_scores_and_ledgers(
    spark, supplied_dir, tmp_path
):
    out = str(tmp_path)
    options = {"calibration_path": f"{tmp_path}/calibration"}
    calibrated_df = scores.calibrate_scores(spark, supplied_dir, out)
    val_means = (
        calibrated_df.where("split = 'val'")
        .selectExpr("avg(calibrated)", "avg(label)")
        .first()
    )
    assert val_means[0] == pytest.approx(val_means[1])
    non_val_df = calibrated_df.where("split IS DISTINCT FROM 'val'")
    non_val_df.write.parquet(f"{out}/later")
    actual_df = scores.calibrate_scores(
        spark, supplied_dir, scores_path=f"{out}/later", **options
    )
    assert_same_rows(actual_df, non_val_df)
    with pytest.raises(
        StaleStageError, match=f"calibration stage .* {MISMATCH_MESSAGE}"
    ):
        scores.calibrate_scores(spark, supplied_dir, strategy=OTHER_STRATEGY, **options)
    (tmp_path / "candles.parquet").symlink_to(f"{supplied_dir}/candles.parquet")
    (tmp_path / "model_scores.parquet").symlink_to(tmp_path / "calibrated_scores")
    performance_df = trading.symbol_performance(
        spark, supplied_dir, scores_path=f"{out}/calibrated_scores"
    )
    assert_same_rows(performance_df, run_reference_sql("symbol_performance", tmp_path))
