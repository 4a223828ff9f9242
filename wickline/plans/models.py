"""Jobs that train, evaluate and apply the classifier.

Jobs that apply the model load it from `model_path`. If that is not set, they use the model in
`output_dir`, training one there first if none exists.
"""

from dataclasses import replace
from functools import cache
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.barriers import is_decided
from wickline.functions.decisions import paper_signal
from wickline.functions.kernels import SERVING_BARS
from wickline.ml import classifier, per_symbol, validation
from wickline.ml.publishing import (
    load_model,
    list_published_versions,
    restore_model,
    save_model,
)
from wickline.operators import evaluation, splits
from wickline.operators.candles import series_by_symbol, latest_bars
from wickline.operators.features import latest_feature_rows
from wickline.operators.lookups import broadcast_if_small
from wickline.operators.signals import with_scores
from wickline.plans import stages
from wickline.schemas import BAR_KEY, SPLIT_SCHEMA
from wickline.settings import Boosting, Sizing, Strategy
from wickline.sources.folders import checkpoint
from wickline.sources.provenance import Provenance
from wickline.sources.tables import read_validated_parquet, read_table
from wickline.sources.workspace import Workspace

# Each per-symbol model is trained in a single task, so it needs a smaller sample.
SYMBOL_BOOSTING = Boosting(max_train_rows=200_000)


def train_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
    boosting: Boosting = Boosting(),
    splits_path: str | None = None,
) -> DataFrame:
    """Fit the classifier on the train split, save it, then score and evaluate the held-out rows.

    The splits are built and written first unless `splits_path` points to the output of
    `training_set`, which must have been labelled with the same settings.
    """
    workspace = Workspace(spark, output_dir)
    if splits_path is None:
        split_rows = stages.build_split_rows(
            stages.read_archive_bars(spark, data_dir), strategy
        )
        rows = stages.store_splits(
            workspace, split_rows, stages.build_labelling_provenance(strategy)
        )
        provenance = stages.provenance_of(workspace, "splitting")
    else:
        rows = read_validated_parquet(spark, splits_path, SPLIT_SCHEMA)
        provenance = Provenance.handed_over(
            spark, splits_path, "splitting", strategy.labelling
        )
    model = stages.store_model(workspace, rows, provenance, boosting)
    return stages.store_evaluation(workspace, model, rows)


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train and publish a model, then score the test rows with the original and a reloaded copy."""
    workspace = Workspace(spark, output_dir)
    rows = stages.build_split_rows(stages.read_archive_bars(spark, data_dir), strategy)
    fitted_model = stages.store_model(
        workspace, rows, stages.build_labelling_provenance(strategy), boosting
    )
    loaded_model = load_model(spark, workspace.path(stages.MODEL))
    scored = classifier.with_probability(
        fitted_model, rows.where("split = 'test'"), "prob_fitted"
    )
    comparison = classifier.with_probability(loaded_model, scored, "prob_loaded")
    return comparison.select(*BAR_KEY, "label", "prob_fitted", "prob_loaded")


def compare_model_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
    boosting: Boosting = Boosting(),
    restore_best: bool = False,
) -> DataFrame:
    """Evaluate every published model version per symbol on the current validation split.

    Training always replaces the active model, even with a worse one. This job exposes such
    regressions, and `restore_best` restores the version with the lowest loss. Only models trained
    on the strategy's labels are compared, and the test split is not used. `in_use` marks the
    version that was active before any restore.
    """
    workspace = Workspace(spark, output_dir)
    path = workspace.path(stages.MODEL)
    get_split_rows = cache(
        lambda: stages.build_split_rows(
            stages.read_archive_bars(spark, data_dir), strategy
        )
    )
    active_dir = stages.resolve_model_path(
        workspace, data_dir, None, strategy, boosting, shared_rows=get_split_rows
    )
    version_dirs = list_published_versions(spark, path, strategy.labelling)
    models = {
        number: load_model(spark, model_dir)
        for number, model_dir in version_dirs.items()
    }
    val = checkpoint(get_split_rows().where("split = 'val'"))
    metrics = checkpoint(validation.evaluate_versions(models, val, strategy.threshold))
    best_version = validation.select_best_version(metrics)
    if restore_best and best_version is not None:
        restore_model(spark, path, best_version)
    in_use = [
        number for number, model_dir in version_dirs.items() if model_dir == active_dir
    ]
    version = F.col("version")
    return metrics.withColumns(
        {"in_use": version.isin(in_use), "best": version.eqNullSafe(best_version)}
    )


def score_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    strategy: Strategy = Strategy(),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Write scores for all feature rows, including undecided ones, for unbiased backtests."""
    workspace = Workspace(spark, output_dir)
    get_rows = cache(
        lambda: stages.build_all_feature_rows(
            stages.read_archive_bars(spark, data_dir), strategy
        )
    )
    model_dir = stages.resolve_model_path(
        workspace,
        data_dir,
        model_path,
        strategy,
        boosting,
        same_labels=True,
        shared_rows=get_rows,
    )
    scored = classifier.with_probability(load_model(spark, model_dir), get_rows())
    scored = checkpoint(scored.select(*BAR_KEY, "label", "split", "prob"))
    stages.store_scores(workspace, scored, model_dir)
    return scored


def saved_model_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    scores_path: str | None = None,
    strategy: Strategy = Strategy(),
    sizing: Sizing = Sizing(),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Backtest the saved model over each symbol's full test period, including undecided bars.

    Scores are computed and written first unless `scores_path` is set, in which case no model is
    needed. Precomputed scores must predict the strategy's labels and, if `model_path` is set, come
    from that model. Writes both ledgers and returns one row per scored bar in the period.
    """
    workspace = Workspace(spark, output_dir)
    if scores_path is not None:
        stages.require_compatible_scores(spark, scores_path, model_path, strategy)
    study = stages.studied_bars(stages.read_archive_bars(spark, data_dir), strategy)
    if scores_path is None:
        model_dir = stages.resolve_model_path(
            workspace, data_dir, model_path, strategy, boosting, same_labels=True
        )
        scored = classifier.with_probability(load_model(spark, model_dir), study.rows)
        scores = stages.store_scores(workspace, scored, model_dir)
    else:
        scores = stages.stored_scores(spark, data_dir, scores_path)
    test_split = splits.with_split(study.where(is_decided()).keep()).where(
        "split = 'test'"
    )
    test_starts = broadcast_if_small(
        test_split.aggregate(F.min("ts").alias("test_start"))
    )
    test_period = study.transform(lambda df: df.join(test_starts, "symbol")).where(
        "ts >= test_start"
    )
    trades = stages.build_study_trades(test_period, scores, strategy)
    metrics = stages.store_both_ledgers(
        workspace, trades, test_starts.select("symbol"), strategy, sizing
    )
    workspace.report("backtest", metrics)
    ledger_fields = {
        "exit_time": "timestamp",
        "exit_price": "double",
        "result": "string",
    }
    ledger_fields |= dict.fromkeys(("pnl", "equity", "drawdown"), "double")
    ledger = workspace.stored(
        "ledger", {"symbol": "string", "entry_time": "timestamp", **ledger_fields}
    )
    bars = test_period.rows.selectExpr(
        *BAR_KEY, "label", "close AS price", "high_volatility"
    )
    return (
        with_scores(bars, scores)
        .join(ledger.withColumnRenamed("entry_time", "ts"), list(BAR_KEY), "left")
        .selectExpr(*bars.columns, "prob", "pnl IS NOT NULL AS traded", *ledger_fields)
    )


def latest_signal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    strategy: Strategy = Strategy(),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Return each symbol's latest probability and signal, and report symbols with too few bars."""
    workspace = Workspace(spark, output_dir)
    model = stages.load_or_train_model(
        workspace, data_dir, model_path, strategy, boosting
    )
    archive = read_table(spark, data_dir, "candles")
    latest_features = checkpoint(
        latest_feature_rows(latest_bars(archive, SERVING_BARS))
    )
    unscored_symbols = (
        archive.select("symbol").distinct().join(latest_features, "symbol", "left_anti")
    )
    workspace.report("symbols_without_signal", unscored_symbols)
    signal = paper_signal("prob", strategy.threshold).alias("signal")
    return classifier.with_probability(model, latest_features).select(
        *BAR_KEY, "price", "prob", signal
    )


def validation_logloss(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = Strategy(),
    boosting: Boosting = Boosting(),
    model_path: str | None = None,
    splits_path: str | None = None,
) -> DataFrame:
    """Compute validation log loss by tree count to show where the model stops improving.

    Builds the splits unless `splits_path` is set, and trains a model unless `model_path` is set.
    """
    if splits_path is None:
        rows = stages.build_split_rows(
            stages.read_archive_bars(spark, data_dir), strategy
        )
    else:
        rows = read_validated_parquet(spark, splits_path, SPLIT_SCHEMA)
        Provenance.handed_over(spark, splits_path, "splitting", strategy.labelling)
    train = rows.where("split = 'train'")
    if model_path is None:
        fit_result = classifier.fit_classifier(train, boosting)
    else:
        model = load_model(spark, model_path, strategy.labelling)
        fit_result = classifier.FitResult(model, *classifier.label_counts(train))
    return validation.loss_by_tree_count(fit_result, rows.where("split = 'val'"))


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    strategy: Strategy = Strategy(),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Rank the classifier's 16 features by importance."""
    workspace = Workspace(spark, output_dir)
    model = stages.load_or_train_model(
        workspace, data_dir, model_path, strategy, boosting
    )
    return validation.rank_feature_importances(spark, model)


def walk_forward_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    blocks: int = 5,
    strategy: Strategy = Strategy(),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Retrain on an expanding window and score the next block to check performance over time."""
    if blocks < 2:
        raise ValueError(f"blocks must be at least 2, not {blocks}")
    workspace = Workspace(spark, output_dir)
    labeled = stages.decided_features(
        stages.read_archive_bars(spark, data_dir), strategy
    )
    rows_with_block = checkpoint(splits.with_block(labeled, blocks).rows)
    scores = validation.walk_forward_scores(rows_with_block, blocks, boosting)
    stored_scores = workspace.store("fold_scores", scores)
    workspace.report(
        "folds", evaluation.classification_metrics_by_group(stored_scores, "fold")
    )
    return stored_scores


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    divisors: tuple[int, ...] = (16, 4, 1),
    strategy: Strategy = Strategy(),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train on increasing amounts of recent history and score the same validation rows each time.

    Shows how much history a usable model needs. The saved model is not modified.
    """
    if not divisors or min(divisors) < 1 or len(set(divisors)) < len(divisors):
        raise ValueError(f"divisors must be distinct and at least 1, not {divisors}")
    workspace = Workspace(spark, output_dir)
    rows = stages.build_split_rows(stages.read_archive_bars(spark, data_dir), strategy)
    train = series_by_symbol(rows.where("split = 'train'"))
    val = rows.where("split = 'val'")
    scores = validation.shortened_history_scores(train, val, divisors, boosting)
    stored_scores = workspace.store("learning_scores", scores)
    workspace.report(
        "learning_curve", evaluation.ranking_metrics(stored_scores, "divisor", "split")
    )
    return stored_scores


def tune_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depths: tuple[int, ...] = (3, 4),
    learning_rates: tuple[float, ...] = (0.05, 0.1),
    strategy: Strategy = Strategy(),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Grid-search tree depth and learning rate on the validation split, and save the best model."""
    candidates = [
        replace(boosting, max_depth=depth, learning_rate=rate)
        for depth, rate in product(max_depths, learning_rates)
    ]
    rows = stages.build_split_rows(stages.read_archive_bars(spark, data_dir), strategy)
    train = rows.where("split = 'train'")
    val = rows.where("split = 'val'")
    comparison, best_model, best_params = validation.compare_candidates(
        train, val, candidates
    )
    path = Workspace(spark, output_dir).path(stages.MODEL)
    save_model(
        spark,
        best_model,
        path,
        stages.build_labelling_provenance(strategy).then("training", vars(best_params)),
    )
    return comparison


def per_symbol_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
    boosting: Boosting = SYMBOL_BOOSTING,
) -> DataFrame:
    """Train and save one model per symbol, then score the held-out rows.

    Features in price units generalize poorly across symbols, hence the separate models. Each is
    stored as a row of the `symbol_models` table.
    """
    workspace = Workspace(spark, output_dir)
    rows = stages.build_split_rows(stages.read_archive_bars(spark, data_dir), strategy)
    symbol_stats = checkpoint(per_symbol.symbol_census(rows))
    workspace.report(
        "unfitted_symbols", symbol_stats.where("NOT fittable").drop("fittable")
    )
    forests = per_symbol.fit_symbol_forests(
        rows.where("split = 'train'"), symbol_stats, boosting
    )
    models = workspace.store("symbol_models", forests)
    return per_symbol.score_with_symbol_forests(
        rows.where("split != 'train'"), symbol_stats, models
    )
