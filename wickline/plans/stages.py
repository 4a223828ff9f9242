"""Persisted stages of the research pipeline, which jobs run individually or in sequence.

Each stage overwrites its own tables and reports in the workspace and returns its output. Provenance
is saved alongside the output and validated by any downstream job that reads it.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from itertools import takewhile

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wickline.functions.barriers import (
    STOP_LOSS,
    TAKE_PROFIT,
    UNDECIDED,
    is_decided,
    result_label,
)
from wickline.functions.decisions import is_confident, predicted_class
from wickline.functions.literals import create_literal_df
from wickline.ml import classifier
from wickline.ml.publishing import (
    load_model,
    find_published_folder,
    require_published_folder,
    save_model,
)
from wickline.operators import evaluation, labels, splits
from wickline.operators.candles import bar_series
from wickline.operators.features import filter_complete_bars, with_complete_features
from wickline.operators.indicators import volatility
from wickline.operators.ledger import as_trades, flat_fee_ledger, margin_ledger
from wickline.operators.metrics import METRICS, curve_metrics, fill_missing_metrics
from wickline.operators.series import Series
from wickline.operators.signals import with_scores
from wickline.schemas import (
    BAR_KEY,
    BAR_VALUES,
    FEATURE_SCHEMA,
    FEATURES,
    SPLIT_SCHEMA,
    TABLE_SCHEMAS,
)
from wickline.settings import LEVERAGED_MODE, PLAIN_MODE, Boosting, Sizing, Strategy
from wickline.sources.folders import checkpoint, exists
from wickline.sources.provenance import Provenance, StaleStageError
from wickline.sources.source_files import table_edition
from wickline.sources.tables import read_validated_parquet, read_table, table_path
from wickline.sources.versioned import VersionedTable
from wickline.sources.workspace import Workspace

log = logging.getLogger(__name__)

MODEL = "model"

# Output folder of each stage that has downstream dependents, in pipeline order.
STAGE_FOLDERS = {
    "features": "features",
    "labelling": "labeled",
    "splitting": "splits",
    "training": MODEL,
}


def read_archive_bars(spark: SparkSession, data_dir: str) -> Series:
    return bar_series(read_table(spark, data_dir, "candles"))


def stored_scores(
    spark: SparkSession, data_dir: str, scores_path: str | None
) -> DataFrame:
    """Read scores from `scores_path` (e.g. `score_rows` output), defaulting to the data folder."""
    path = scores_path or table_path(data_dir, "model_scores")
    return read_validated_parquet(spark, path, TABLE_SCHEMAS["model_scores"])


def studied_bars(bars: Series, strategy: Strategy) -> Series:
    """Compute features, labels, volatility and trade outcomes in one shuffle, then checkpoint."""
    enriched_bars = bars.rolling(
        labels.trade_outcomes(strategy),
        volatility(strategy.volatility_ratio, keep=BAR_VALUES),
        with_complete_features(keep=["close"]),
    )
    outcome_cols = (
        "close",
        "high_volatility",
        "exit_time",
        "exit_price",
        "result",
        "label",
    )
    return (
        enriched_bars.with_columns(label=result_label())
        .keep(*outcome_cols, *FEATURES)
        .checkpointed()
    )


def build_study_trades(
    enriched_bars: Series, scores: DataFrame, strategy: Strategy
) -> Series:
    """Build the trades that the scores trigger on the output of `studied_bars`."""
    confident_scores = scores.where(is_confident("prob", strategy.threshold))
    eligible_bars = enriched_bars.where("high_volatility AND exit_time IS NOT NULL")
    return as_trades(
        eligible_bars.transform(lambda df: with_scores(df, confident_scores))
    ).checkpointed()


def decided_features(bars: Series, strategy: Strategy) -> Series:
    """Return the decided rows used for modelling, computing features and labels in one shuffle."""
    labeled = bars.rolling(labels.first_touches(strategy), with_complete_features())
    return labeled.where(is_decided()).settle()


def compute_decided_labels(bars: Series, strategy: Strategy) -> Series:
    """Return the same rows as `decided_features` with labels only, which is much cheaper."""
    labeled = bars.rolling(labels.first_touches(strategy), filter_complete_bars())
    return labeled.where(is_decided()).keep("label").settle()


def build_split_rows(bars: Series, strategy: Strategy) -> DataFrame:
    """Assign splits to the decided feature rows, checkpointed since training makes many passes."""
    decided = decided_features(bars, strategy)
    # Long series are already checkpointed.
    decided = replace(decided, whole=checkpoint(decided.whole))
    return splits.assign_splits_by_cutoff(decided.rows, decided)


def build_all_feature_rows(bars: Series, strategy: Strategy) -> DataFrame:
    """Return the rows of `build_split_rows` plus the undecided rows, whose split is null."""
    labeled = bars.rolling(
        labels.first_touches(strategy), with_complete_features()
    ).checkpointed()
    decided = labeled.where(is_decided())
    undecided_df = labeled.rows.where(~is_decided())
    split_df = splits.assign_splits_by_cutoff(decided.rows, decided)
    return split_df.unionByName(undecided_df, allowMissingColumns=True)


def snapshot_archive_provenance(
    spark: SparkSession, data_dir: str, with_pages: bool = False
) -> Provenance:
    """Snapshot the state of the input files. Call before reading them so no change is missed."""
    tables = ("candles", "candle_pages") if with_pages else ("candles",)
    editions = (table_edition(spark, data_dir, name) for name in tables)
    return Provenance("download", edition=" ".join(editions))


def build_labelling_provenance(strategy: Strategy) -> Provenance:
    """Build provenance for rows labelled directly from the archive without being persisted."""
    return Provenance("labelling", strategy.labelling)


def provenance_of(workspace: Workspace, stage: str) -> Provenance:
    return Provenance.required(
        workspace.spark, workspace.path(STAGE_FOLDERS[stage]), stage, {}
    )


def require_upstream_stages(
    workspace: Workspace, start: str, strategy: Strategy, boosting: Boosting
) -> None:
    """Raise unless every stage before `start` is stored with matching settings and lineage."""
    source = None
    for stage in takewhile(lambda name: name != start, STAGE_FOLDERS):
        source = _require_valid_stage(workspace, stage, source, strategy, boosting)


def find_first_stale_stage(
    workspace: Workspace, archive: Provenance, strategy: Strategy, boosting: Boosting
) -> tuple[str, str]:
    """Return the first stage that must run for this archive and these settings, and the reason.

    Trading always reruns because it is cheap and has no dependents. Only metadata is read.
    """
    source = archive
    for stage in STAGE_FOLDERS:
        try:
            source = _require_valid_stage(workspace, stage, source, strategy, boosting)
        except (FileNotFoundError, StaleStageError) as error:
            return stage, str(error)
    return "trading", "All earlier stages are current"


def _require_valid_stage(
    workspace: Workspace,
    stage: str,
    source: Provenance | None,
    strategy: Strategy,
    boosting: Boosting,
) -> Provenance:
    spark = workspace.spark
    path = workspace.path(STAGE_FOLDERS[stage])
    if not exists(spark, path):
        raise FileNotFoundError(f"The {stage} stage is not stored at {path}")
    folder = find_published_folder(spark, path) if stage == "training" else path
    settings_by_stage = {
        "features": {},
        "training": _get_required_model_settings(strategy, boosting),
    }
    settings = settings_by_stage.get(stage, strategy.labelling)
    return Provenance.required(spark, folder or path, stage, settings, source)


def _get_required_model_settings(
    strategy: Strategy, boosting: Boosting
) -> dict[str, float]:
    """Return the settings a saved model must match: labelling, plus boosting if non-default."""
    return strategy.labelling | ({} if boosting == Boosting() else vars(boosting))


def store_features(
    workspace: Workspace, rows: DataFrame, source: Provenance
) -> DataFrame:
    stored_df = workspace.store("features", rows.select(*FEATURE_SCHEMA))
    source.then("features").save(workspace.spark, workspace.path("features"))
    shape_df = stored_df.agg(
        F.count("*").alias("row_count"), F.lit(len(FEATURES)).alias("feature_count")
    )
    workspace.report("feature_shape", shape_df)
    return stored_df


def with_labels(features: DataFrame, bars: Series, strategy: Strategy) -> DataFrame:
    return labels.attach_labels(
        features, bars.rolling(labels.first_touches(strategy)).rows
    )


def store_labeled(
    workspace: Workspace, labeled_df: DataFrame, source: Provenance, strategy: Strategy
) -> DataFrame:
    """Store the decided rows and report label counts before and after dropping undecided rows."""
    outcomes = (TAKE_PROFIT, STOP_LOSS, UNDECIDED)
    count_exprs = (
        F.count_if(F.col("label") == label).alias(str(label)) for label in outcomes
    )
    observation = Observation()
    df = labeled_df.select(*FEATURE_SCHEMA, "label")
    stored_df = workspace.store(
        "labeled", df.observe(observation, *count_exprs).where(is_decided())
    )
    source.then("labelling", strategy.labelling).save(
        workspace.spark, workspace.path("labeled")
    )
    totals = {label: observation.get[str(label)] for label in outcomes}
    label_counts = [
        (label, total, total * (label != UNDECIDED)) for label, total in totals.items()
    ]
    schema = {"label": "int", "rows_before": "bigint", "rows_after": "bigint"}
    workspace.report(
        "label_counts", create_literal_df(workspace.spark, label_counts, **schema)
    )
    return stored_df


def store_splits(
    workspace: Workspace, rows: DataFrame, source: Provenance
) -> DataFrame:
    """Store the rows partitioned by split, so that each split can be read independently."""
    stored_df = workspace.store("splits", rows.select(*SPLIT_SCHEMA), "split")
    source.then("splitting").save(workspace.spark, workspace.path("splits"))
    workspace.report("split_sizes", splits.split_sizes(stored_df))
    return stored_df


def store_model(
    workspace: Workspace, rows: DataFrame, source: Provenance, boosting: Boosting
) -> PipelineModel | None:
    """Fit on the train split and save the result. Return None unless both classes are present."""
    model = classifier.fit_classifier(rows.where("split = 'train'"), boosting).model
    if model is None:
        log.warning("The train rows lack a label, so no model was fitted")
    provenance = source.then("training", vars(boosting))
    save_model(workspace.spark, model, workspace.path(MODEL), provenance)
    return model


def store_evaluation(
    workspace: Workspace, model: PipelineModel | None, rows: DataFrame
) -> DataFrame:
    """Score the validation and test splits, store the scores and report evaluation metrics."""
    held_out_df = classifier.with_probability(model, rows.where("split != 'train'"))
    predicted_col = predicted_class().alias("predicted")
    scores = workspace.store(
        "held_out_scores",
        held_out_df.select(*BAR_KEY, "split", "label", "prob", predicted_col),
    )
    workspace.report("precision_recall", evaluation.split_precision_recall(scores))
    workspace.report(
        "val_histogram", evaluation.confidence_bins(scores.where("split = 'val'"))
    )
    workspace.report(
        "test_classes", evaluation.class_report(scores.where("split = 'test'"))
    )
    return scores


def resolve_model_path(
    workspace: Workspace,
    data_dir: str,
    model_path: str | None,
    strategy: Strategy,
    boosting: Boosting,
    same_labels: bool = False,
    shared_rows: Callable[[], DataFrame] | None = None,
) -> str:
    """Return the folder of the published model at `model_path`, defaulting to the workspace's.

    If the workspace has no model, one is first trained on the archive. The workspace model is
    rejected unless it matches the strategy's label settings and, if non-default, `boosting`.
    An explicit `model_path` must exist and, with `same_labels`, must match the label settings too.
    A job that also needs the `build_split_rows` output can supply it for reuse via `shared_rows`.
    """
    spark = workspace.spark
    path = workspace.path(MODEL)
    if model_path is not None:
        return require_published_folder(
            spark, model_path, strategy.labelling if same_labels else {}
        )
    if find_published_folder(spark, path) is None:
        split_df = (
            shared_rows()
            if shared_rows
            else build_split_rows(read_archive_bars(spark, data_dir), strategy)
        )
        store_model(workspace, split_df, build_labelling_provenance(strategy), boosting)
    return require_published_folder(
        spark, path, _get_required_model_settings(strategy, boosting)
    )


def load_or_train_model(
    workspace: Workspace,
    data_dir: str,
    model_path: str | None,
    strategy: Strategy,
    boosting: Boosting,
) -> PipelineModel | None:
    folder = resolve_model_path(workspace, data_dir, model_path, strategy, boosting)
    return load_model(workspace.spark, folder)


def store_scores(
    workspace: Workspace, scored_df: DataFrame, model_folder: str
) -> DataFrame:
    """Store scores along with the settings and version of the model that produced them."""
    spark = workspace.spark
    stored_df = workspace.store("scores", scored_df.select(*BAR_KEY, "prob"))
    Provenance.of(spark, model_folder).then("scoring").save(
        spark, workspace.path("scores")
    )
    return stored_df


def require_compatible_scores(
    spark: SparkSession, scores_path: str, model_path: str | None, strategy: Strategy
) -> None:
    """Raise if stored scores do not match the label settings or, if given, the published model."""
    if model_path is None:
        Provenance.handed_over(spark, scores_path, "scoring", strategy.labelling)
    else:
        model_provenance = Provenance.of(
            spark, require_published_folder(spark, model_path, strategy.labelling)
        )
        Provenance.required(
            spark, scores_path, "scoring", strategy.labelling, model_provenance
        )


def store_plain_ledger(
    workspace: Workspace, trades: Series, strategy: Strategy
) -> DataFrame:
    stored_df = workspace.store("ledger", flat_fee_ledger(trades, strategy.fee))
    workspace.report("ledger", compute_symbol_metrics(stored_df))
    return stored_df


def store_leveraged_ledger(
    workspace: Workspace, trades: Series, strategy: Strategy, sizing: Sizing
) -> DataFrame:
    stored_df = workspace.store(
        "leveraged_ledger", margin_ledger(trades, strategy.fee, sizing)
    )
    final_capital = F.max_by("capital_after", "entry_time").alias("final_capital")
    workspace.report(
        "leveraged_ledger", compute_symbol_metrics(stored_df, final_capital)
    )
    return stored_df


def store_both_ledgers(
    workspace: Workspace,
    trades: Series,
    symbols: DataFrame,
    strategy: Strategy,
    sizing: Sizing,
) -> DataFrame:
    """Store the unleveraged and leveraged ledgers and return metrics per symbol and mode."""

    def build_mode_metrics(mode: str, leverage: float, ledger: DataFrame) -> DataFrame:
        metrics_df = fill_missing_metrics(
            symbols, compute_symbol_metrics(ledger), ["symbol"]
        )
        mode_cols = F.lit(mode).alias("mode"), F.lit(float(leverage)).alias("leverage")
        return metrics_df.select(
            "symbol", *mode_cols, *symbols.drop("symbol").columns, *METRICS
        )

    plain_metrics = build_mode_metrics(
        PLAIN_MODE, 1, store_plain_ledger(workspace, trades, strategy)
    )
    leveraged_df = store_leveraged_ledger(workspace, trades, strategy, sizing)
    return plain_metrics.unionByName(
        build_mode_metrics(LEVERAGED_MODE, sizing.leverage, leveraged_df)
    )


def compute_symbol_metrics(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    return curve_metrics(ledger, ["symbol"], *extra_aggs)


def append_sweep_history(
    workspace: Workspace, table: str, *sweeps: DataFrame
) -> VersionedTable:
    """Append each sweep with the next `sweep_no`, then export the full history as CSV."""
    schema = {"sweep_no": "int"} | {
        name: dtype for df in sweeps for name, dtype in df.dtypes
    }
    history = workspace.versioned(table, schema)
    for sweep_df in sweeps:
        version = history.next_version()
        history.commit(sweep_df.withColumn("sweep_no", F.lit(version + 1)), version)
    workspace.export(f"{table}_csv", history.read())
    return history
