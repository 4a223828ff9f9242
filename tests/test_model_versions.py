"""Tests for comparing and restoring published model versions, and for score provenance."""

import shutil
from functools import partial

import pytest

from tests.support import FEW_TREES, get_data_file_mtimes, to_pandas, log_loss
from wickline import Strategy
from wickline.ml.classifier import fit_classifier
from wickline.ml.publishing import find_published_folder, restore_model, save_model
from wickline.plans import models
from wickline.sources.provenance import Provenance, StaleStageError


@pytest.fixture(scope="module")
def worsened(spark, supplied_dir, trained_dir, tmp_path_factory):
    """Build an output directory whose latest model version is worse than its first.

    Version 0 is a good model with saved scores, 1 has different label settings, 2 has no model,
    3 is an interrupted write and 4 is trained on inverted labels.
    """
    output_dir = shutil.copytree(
        trained_dir, tmp_path_factory.mktemp("versions") / "out"
    )
    models.score_rows(spark, supplied_dir, str(output_dir))
    train_df = spark.read.parquet(f"{output_dir}/splits/split=train")
    model_path = f"{output_dir}/model"
    inverted_model = fit_classifier(
        train_df.withColumn("label", 1 - train_df.label), FEW_TREES
    ).model
    save_model(
        spark,
        inverted_model,
        model_path,
        Provenance("training", Strategy(max_hold=9).labelling),
    )
    save_model(spark, None, model_path, Provenance("training", Strategy().labelling))
    (output_dir / "model/version=3/metadata").mkdir(parents=True)
    save_model(
        spark, inverted_model, model_path, Provenance("training", Strategy().labelling)
    )
    return output_dir


@pytest.fixture
def out(worsened, tmp_path):
    return str(shutil.copytree(worsened, tmp_path / "copy"))


def test_best_version_is_identified_and_restored(spark, supplied_dir, out):
    comparison_pdf = to_pandas(
        models.compare_model_versions(spark, supplied_dir, out, restore_best=True)
    )
    version_flags = set(
        comparison_pdf[["version", "in_use", "best"]].itertuples(index=False, name=None)
    )
    assert version_flags == {(0, False, True), (4, True, False)}
    scores_pdf = to_pandas(
        spark.read.parquet(f"{out}/held_out_scores").where("split = 'val'")
    )
    first_version_pdf = comparison_pdf[comparison_pdf.version == 0].set_index("symbol")
    assert set(first_version_pdf.index) == set(scores_pdf.symbol)
    for symbol, symbol_pdf in scores_pdf.groupby("symbol"):
        signals_pdf = symbol_pdf[symbol_pdf.prob > Strategy.threshold]
        expected = [
            len(symbol_pdf),
            log_loss(symbol_pdf.label, symbol_pdf.prob),
            len(signals_pdf),
            signals_pdf.label.sum(),
        ]
        actual = first_version_pdf.loc[
            symbol, ["val_rows", "log_loss", "signals", "hits"]
        ]
        assert list(actual) == pytest.approx(expected)
    restore_model(spark, f"{out}/model", 0)
    restored_pdf = to_pandas(models.compare_model_versions(spark, supplied_dir, out))
    assert find_published_folder(spark, f"{out}/model").endswith("version=5")
    assert (
        set(restored_pdf.version) == {4, 5}
        and (restored_pdf.in_use == restored_pdf.best).all()
    )
    assert restored_pdf[restored_pdf.best].log_loss.sum() == pytest.approx(
        first_version_pdf.log_loss.sum()
    )


def test_restoring_incomplete_or_missing_version_raises(spark, out):
    for version in (3, 7):
        with pytest.raises(FileNotFoundError, match=f"version={version}"):
            restore_model(spark, f"{out}/model", version)


def test_comparison_is_empty_without_models(spark, empty_dir):
    assert models.compare_model_versions(spark, empty_dir, restore_best=True).isEmpty()


def test_backtest_rejects_scores_from_different_labels_or_model(
    spark, supplied_dir, out
):
    backtest = partial(models.saved_model_backtest, spark, supplied_dir, out)
    mtimes_before = get_data_file_mtimes(out)
    model_path = f"{out}/model"
    scores_path = f"{out}/scores"
    with pytest.raises(
        StaleStageError, match="scoring stage .* take_profit 0.0023 instead of"
    ):
        backtest(scores_path=scores_path, strategy=Strategy(take_profit=0.0016))
    with pytest.raises(StaleStageError, match="scoring stage .* stored training stage"):
        backtest(model_path, scores_path)
    assert get_data_file_mtimes(out) == mtimes_before
    restore_model(spark, model_path, 0)
    assert not backtest(model_path, scores_path).isEmpty()
