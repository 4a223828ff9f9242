"""Jobs that label bars by their forward outcome and split the labeled rows chronologically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions import barriers, costs
from wickline.operators import labels, splits
from wickline.operators.features import filter_complete_bars, with_complete_features
from wickline.operators.signals import bars_after_signals
from wickline.plans import stages
from wickline.schemas import BAR_KEY, FEATURE_SCHEMA, LABELED_SCHEMA
from wickline.settings import Grid, Strategy
from wickline.sources.folders import checkpoint
from wickline.sources.provenance import Provenance
from wickline.sources.tables import read_validated_parquet, read_table
from wickline.sources.workspace import Workspace


def labeled_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
    features_path: str | None = None,
) -> DataFrame:
    """Label a stored feature table, drop the undecided rows and store the rest.

    The feature table is built first unless `features_path` is set. The job fails if a feature row
    has no matching bar.
    """
    archive_provenance = stages.snapshot_archive_provenance(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    bars = stages.read_archive_bars(spark, data_dir)
    if features_path is None:
        features = stages.store_features(
            workspace, bars.rolling(with_complete_features()).rows, archive_provenance
        )
        provenance = stages.provenance_of(workspace, "features")
    else:
        features = read_validated_parquet(spark, features_path, FEATURE_SCHEMA)
        provenance = Provenance.handed_over(spark, features_path, "features", {})
    labeled_df = stages.with_labels(features, bars, strategy)
    return stages.store_labeled(workspace, labeled_df, provenance, strategy)


def training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
    labeled_path: str | None = None,
) -> DataFrame:
    """Split each symbol's labeled rows 70/15/15 chronologically and store the three sets.

    The rows are built first unless `labeled_path` points to the output of `labeled_features`,
    which must have been labeled with the same settings.
    """
    if labeled_path is None:
        split_df = stages.build_split_rows(
            stages.read_archive_bars(spark, data_dir), strategy
        )
        provenance = stages.build_labelling_provenance(strategy)
    else:
        split_df = splits.assign_splits_by_cutoff(
            read_validated_parquet(spark, labeled_path, LABELED_SCHEMA)
        )
        provenance = Provenance.handed_over(
            spark, labeled_path, "labelling", strategy.labelling
        )
    return stages.store_splits(Workspace(spark, output_dir), split_df, provenance)


def first_touch_labels(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Compute each bar's take-profit and stop-loss barriers and label it by the first one touched."""
    labeled_bars = stages.read_archive_bars(spark, data_dir).rolling(
        labels.first_touches(strategy)
    )
    return labeled_bars.rows.select(
        *BAR_KEY,
        barriers.upper_barrier(strategy.take_profit).alias("tp_price"),
        barriers.lower_barrier(strategy.stop_loss).alias("sl_price"),
        "label",
    )


def first_touch_exits(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Simulate the exit of a long trade opened at each bar's close, for use with any signal."""
    trades = stages.read_archive_bars(spark, data_dir).rolling(
        labels.trade_exits(strategy)
    )
    return trades.rows.withColumn("entry_price", F.col("close")).select(
        "symbol",
        F.col("ts").alias("entry_time"),
        "exit_time",
        "entry_price",
        "exit_price",
        "result",
        "bars_held",
        "both_touched",
        costs.flat_fee_return(strategy.fee).alias("net_return"),
    )


def forward_bars(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Return the bars following each score above the threshold, for post-signal price analysis."""
    candles, scores = (
        read_table(spark, data_dir, name) for name in ("candles", "model_scores")
    )
    return bars_after_signals(candles, scores, strategy)


def label_distribution(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Report each symbol's class balance, with and without the undecided rows."""
    bars = stages.read_archive_bars(spark, data_dir)
    labeled_bars = bars.rolling(labels.first_touches(strategy), filter_complete_bars())
    return labels.label_shares(labeled_bars.rows)


def label_sweep(
    spark: SparkSession,
    data_dir: str,
    take_profits: tuple[float, ...] = Grid.take_profits,
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Report each symbol's class balance at each take-profit level, without training a model."""
    bars = stages.read_archive_bars(spark, data_dir)
    bars_with_lookahead = bars.rolling(
        labels.with_barrier_outlook(strategy), filter_complete_bars()
    )
    return labels.label_counts_by_target(bars_with_lookahead.rows, take_profits)


def split_summary(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Report size, time range and positive labels of each symbol's splits."""
    decided_labels = stages.compute_decided_labels(
        stages.read_archive_bars(spark, data_dir), strategy
    )
    return splits.split_sizes(splits.with_split(decided_labels).rows)


def approx_split_cutoffs(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Estimate two cutoff times shared by all symbols, so train and test periods do not overlap."""
    decided_labels = stages.compute_decided_labels(
        stages.read_archive_bars(spark, data_dir), strategy
    )
    return splits.pooled_cutoffs(checkpoint(decided_labels.rows.select("ts")))
