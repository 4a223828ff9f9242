"""Jobs that validate, evaluate and calibrate stored scores from a previously trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.barriers import is_decided
from wickline.functions.validity import is_probability
from wickline.ml.calibration import fit_calibration, apply_calibration
from wickline.ml.publishing import load_model, save_model
from wickline.operators import evaluation, signals
from wickline.operators.labels import first_touches
from wickline.operators.splits import with_split
from wickline.plans.stages import (
    read_archive_bars,
    compute_decided_labels,
    build_labelling_provenance,
    stored_scores,
)
from wickline.schemas import BAR_KEY
from wickline.settings import Strategy
from wickline.sources.folders import checkpoint
from wickline.sources.tables import read_table
from wickline.sources.workspace import Workspace

CALIBRATION = "calibration"


def _load_scored_splits(
    spark: SparkSession, data_dir: str, strategy: Strategy
) -> DataFrame:
    """Return the scored validation and test rows. Splits are assigned before joining the scores."""
    rows = with_split(
        compute_decided_labels(read_archive_bars(spark, data_dir), strategy)
    ).rows
    scores = read_table(spark, data_dir, "model_scores")
    return signals.with_scores(rows.where("split != 'train'"), scores)


def _load_scored_labels(
    spark: SparkSession, data_dir: str, strategy: Strategy
) -> DataFrame:
    """Return every scored bar with a decided label, whether or not it has features."""
    decided_bars = (
        read_archive_bars(spark, data_dir)
        .rolling(first_touches(strategy))
        .where(is_decided())
    )
    return signals.with_scores(
        decided_bars.rows, read_table(spark, data_dir, "model_scores")
    )


def precision_recall(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Compute precision and recall for class 1 on the validation and test splits."""
    return evaluation.split_precision_recall(
        _load_scored_splits(spark, data_dir, strategy)
    )


def classification_report(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Report precision, recall and F1 per class on the test split, with accuracy and averages."""
    scored = _load_scored_splits(spark, data_dir, strategy)
    return evaluation.class_report(scored.where("split = 'test'"))


def probability_histogram(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Count validation scores in six confidence bins."""
    scored = _load_scored_splits(spark, data_dir, strategy)
    return evaluation.confidence_bins(scored.where("split = 'val'"))


def threshold_curve(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Compute signal count, precision and recall per threshold to help tune the entry threshold."""
    return evaluation.threshold_sweep(_load_scored_labels(spark, data_dir, strategy))


def score_quality(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Compute ranking, log loss and calibration metrics for each symbol's scores."""
    return evaluation.ranking_metrics(
        _load_scored_labels(spark, data_dir, strategy), "symbol"
    )


def calibrate_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
    scores_path: str | None = None,
    calibration_path: str | None = None,
) -> DataFrame:
    """Calibrate scores to the positive rates observed on the validation split.

    A calibration model is fitted and saved unless `calibration_path` points to an existing one.
    The result is written to `calibrated_scores`, which trading jobs accept as `scores_path`.
    """
    workspace = Workspace(spark, output_dir)
    scores = stored_scores(spark, data_dir, scores_path).where(
        is_probability(F.col("prob"))
    )
    rows = with_split(
        compute_decided_labels(read_archive_bars(spark, data_dir), strategy)
    ).rows
    scored = checkpoint(
        scores.dropDuplicates(list(BAR_KEY)).join(rows, list(BAR_KEY), "left")
    )
    if calibration_path is None:
        calibrator = fit_calibration(scored.where("split = 'val'"))
        provenance = build_labelling_provenance(strategy).then(CALIBRATION)
        save_model(spark, calibrator, workspace.path(CALIBRATION), provenance)
    else:
        calibrator = load_model(
            spark, calibration_path, strategy.labelling, CALIBRATION
        )
    calibrated = apply_calibration(calibrator, scored)
    workspace.store(
        "calibrated_scores", calibrated.selectExpr(*BAR_KEY, "calibrated AS prob")
    )
    return calibrated.select(*BAR_KEY, "split", "label", "prob", "calibrated")


def entry_signals(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Join each score to its bar's price and volatility, and derive the entry decisions."""
    scores = read_table(spark, data_dir, "model_scores")
    return signals.entry_decisions(read_archive_bars(spark, data_dir), scores, strategy)


def unmatched_scores(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List scores with an invalid probability or no usable bar. If `strict`, raise on the latter."""
    scores, archive = (
        read_table(spark, data_dir, name) for name in ("model_scores", "candles")
    )
    if strict and (example := signals.scores_without_bar(scores, archive).first()):
        raise LookupError(
            f"The score of {example.symbol} at {example.ts} has no usable bar"
        )
    return signals.untradable_scores(scores, archive)
