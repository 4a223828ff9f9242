"""The end-to-end research pipeline, for a single configuration or a parameter grid.

These jobs backtest only the model's test rows. Those were labelled with hindsight and never time
out, so results are optimistic compared with live trading. `saved_model_backtest` avoids this
look-ahead bias.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.literals import create_literal_df
from wickline.ml.classifier import FitResult, label_counts
from wickline.ml.publishing import load_model
from wickline.ml.retraining import retrained_setups
from wickline.ml.validation import loss_by_tree_count
from wickline.operators.candles import (
    backfill_changes,
    bar_series,
    filter_to_matching_days,
    symbols_with_bars,
)
from wickline.operators.ledger import signal_trades
from wickline.operators.metrics import METRICS
from wickline.operators.splits import SPLITS, assign_splits_by_cutoff
from wickline.operators.sweeps import SETTING_COLUMNS, compute_grid_metrics
from wickline.plans import stages
from wickline.plans.downloads import ingest_candle_pages
from wickline.plans.features import feature_matrix
from wickline.schemas import BAR_COLUMNS, FEATURE_SCHEMA, LABELED_SCHEMA, SPLIT_SCHEMA
from wickline.settings import Boosting, Grid, Sizing, Strategy
from wickline.sources.folders import checkpoint
from wickline.sources.tables import read_validated_parquet, read_table
from wickline.sources.workspace import Workspace

RESUMABLE_STAGES = ("labelling", "splitting", "training", "trading")


def candles_to_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
    sizing: Sizing = Sizing(),
    boosting: Boosting = Boosting(),
    ingest_pages: bool = False,
) -> DataFrame:
    """Build features, labels, splits, a model, both ledgers and their metrics from candles.

    Each stage's output is persisted and overwritten on rerun. If `ingest_pages` is set, bars
    missing from the archive are first backfilled from the downloaded pages.
    """
    workspace = Workspace(spark, output_dir)
    archive_provenance = stages.snapshot_archive_provenance(
        spark, data_dir, ingest_pages
    )
    archive = read_table(spark, data_dir, "candles")
    if ingest_pages:
        downloaded = ingest_candle_pages(spark, data_dir, workspace.root)
        new_bars = backfill_changes(
            downloaded, filter_to_matching_days(downloaded, archive)
        ).select(*BAR_COLUMNS)
        archive = archive.unionByName(workspace.store("added_candles", new_bars))
    study = stages.studied_bars(bar_series(archive), strategy)
    stages.store_features(workspace, study.rows, archive_provenance)
    get_provenance = partial(stages.provenance_of, workspace)
    labeled = stages.store_labeled(
        workspace, study.rows, get_provenance("features"), strategy
    )
    rows = stages.store_splits(
        workspace, assign_splits_by_cutoff(labeled), get_provenance("labelling")
    )
    model = stages.store_model(workspace, rows, get_provenance("splitting"), boosting)
    scores = stages.store_evaluation(workspace, model, rows).where("split = 'test'")
    trades = stages.build_study_trades(study, scores, strategy)
    test_counts = rows.groupBy("symbol").agg(
        F.expr("count_if(split = 'test')").alias("test_rows")
    )
    return stages.store_both_ledgers(workspace, trades, test_counts, strategy, sizing)


def resume_from_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_at: str = RESUMABLE_STAGES[0],
    strategy: Strategy = Strategy(),
    sizing: Sizing = Sizing(),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Rerun the pipeline from `start_at` and return a per-symbol summary of the stored outputs.

    `start_at` is labelling, splitting, training or trading. Upstream outputs must exist in
    `output_dir` and are only read; the rest are overwritten. Nothing is written if an upstream
    stage was built with different settings or from inputs that have since been replaced.
    """
    if start_at not in RESUMABLE_STAGES:
        raise ValueError(f"start_at must be one of {RESUMABLE_STAGES}, not {start_at}")
    stages_to_run = RESUMABLE_STAGES[RESUMABLE_STAGES.index(start_at) :]
    workspace = Workspace(spark, output_dir)
    bars = stages.read_archive_bars(spark, data_dir)
    stages.require_upstream_stages(workspace, start_at, strategy, boosting)
    get_provenance = partial(stages.provenance_of, workspace)
    features = workspace.stored("features", FEATURE_SCHEMA)
    if "labelling" in stages_to_run:
        relabeled = stages.with_labels(features, bars, strategy)
        stages.store_labeled(workspace, relabeled, get_provenance("features"), strategy)
    labeled = workspace.stored("labeled", LABELED_SCHEMA)
    if "splitting" in stages_to_run:
        stages.store_splits(
            workspace, assign_splits_by_cutoff(labeled), get_provenance("labelling")
        )
    rows = workspace.stored("splits", SPLIT_SCHEMA)
    if "training" in stages_to_run:
        stages.store_model(workspace, rows, get_provenance("splitting"), boosting)
    model = load_model(spark, workspace.path(stages.MODEL))
    fit_result = FitResult(model, *label_counts(rows.where("split = 'train'")))
    workspace.report(
        "validation_loss", loss_by_tree_count(fit_result, rows.where("split = 'val'"))
    )
    scores = stages.store_evaluation(workspace, model, rows).where("split = 'test'")
    trades = signal_trades(bars, scores, strategy).checkpointed()
    plain_ledger = stages.store_plain_ledger(workspace, trades, strategy)
    leveraged_ledger = stages.store_leveraged_ledger(
        workspace, trades, strategy, sizing
    )
    return _summarize_stages(features, labeled, rows, plain_ledger, leveraged_ledger)


def update_research(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
    sizing: Sizing = Sizing(),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Refresh the stored pipeline outputs, starting at the first stale stage.

    A stage is stale if it is missing or incomplete, was built with different settings, or depends
    on inputs that have since been replaced, including archive files. The `update` report records
    that stage and the reason. Returns the result of `resume_from_stage`.
    """
    workspace = Workspace(spark, output_dir)
    archive_provenance = stages.snapshot_archive_provenance(spark, data_dir)
    start_at, reason = stages.find_first_stale_stage(
        workspace, archive_provenance, strategy, boosting
    )
    update_report = create_literal_df(
        spark, [(start_at, reason)], start_at="string", reason="string"
    )
    workspace.report("update", update_report)
    if start_at == "features":
        feature_matrix(spark, data_dir, workspace.root)
        start_at = RESUMABLE_STAGES[0]
    return resume_from_stage(
        spark, data_dir, workspace.root, start_at, strategy, sizing, boosting
    )


def _summarize_stages(
    features: DataFrame,
    labeled: DataFrame,
    rows: DataFrame,
    plain_ledger: DataFrame,
    leveraged_ledger: DataFrame,
) -> DataFrame:
    def agg_by_symbol(df: DataFrame, **agg_exprs: str) -> DataFrame:
        return df.groupBy("symbol").agg(
            *(F.expr(sql).alias(name) for name, sql in agg_exprs.items())
        )

    split_count_exprs = {
        f"{name}_rows": f"count_if(split = '{name}')" for name in SPLITS
    }
    equity_expr = "max_by(equity, entry_time)"
    summaries = (
        agg_by_symbol(features, feature_rows="count(*)"),
        agg_by_symbol(
            labeled, labeled_rows="count(*)", positives="count_if(label = 1)"
        ),
        agg_by_symbol(
            rows,
            **split_count_exprs,
            test_start="min(ts) FILTER (WHERE split = 'test')",
        ),
        agg_by_symbol(
            plain_ledger,
            total_trades="count(*)",
            wins="count_if(pnl > 0)",
            final_equity=equity_expr,
        ),
        agg_by_symbol(leveraged_ledger, leveraged_equity=equity_expr),
    )
    summary = reduce(lambda left, right: left.join(right, "symbol", "left"), summaries)
    return summary.fillna(1.0, ["final_equity", "leveraged_equity"]).fillna(0)


def parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = Grid(),
    strategy: Strategy = Strategy(),
    boosting: Boosting = Boosting(),
    features_path: str | None = None,
) -> DataFrame:
    """Retrain per take-profit, backtest each threshold and mode, and append to the sweep history.

    Features are computed unless `features_path` points to the output of `feature_matrix`.
    """
    archive = read_table(spark, data_dir, "candles")
    features = features_path and read_validated_parquet(
        spark, features_path, FEATURE_SCHEMA
    )
    setups, test_counts = retrained_setups(
        bar_series(archive), features, grid, strategy, boosting
    )
    results = checkpoint(
        compute_grid_metrics(setups, symbols_with_bars(archive), grid, strategy.fee)
        .join(test_counts, ["symbol", "take_profit"], "left")
        .fillna({"test_rows": 0})
        .select("symbol", *SETTING_COLUMNS, "test_rows", *METRICS)
    )
    stages.append_sweep_history(
        Workspace(spark, output_dir), "retrained_history", results
    )
    return results
