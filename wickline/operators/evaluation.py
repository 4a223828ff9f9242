"""Classification metrics for rows with a `label` of 0 or 1 and a predicted `prob` of label 1."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.decisions import log_loss, predicted_class, ratio_or_zero
from wickline.operators.series import Series, running_sum
from wickline.operators.summaries import aggregate_summary_rows
from wickline.sources.folders import checkpoint

# The edges of the confidence bins; each bin includes its upper edge.
CONFIDENCE_EDGES = (0.0, 0.55, 0.6, 0.65, 0.7, 0.8, 1.0)

# The (predicted class, true label) of each confusion matrix cell.
_OUTCOMES = {
    "true_pos": (1, 1),
    "false_pos": (1, 0),
    "false_neg": (0, 1),
    "true_neg": (0, 0),
}

# Number of probability buckets used to rank a symbol with a large number of distinct scores.
_SCORE_BANDS = 256


def _confusion_counts(condition: Column) -> dict[str, Column]:
    return {
        name: F.count_if(
            condition & (predicted_class() == predicted) & (F.col("label") == label)
        )
        for name, (predicted, label) in _OUTCOMES.items()
    }


def _positive_class_metrics(condition: Column) -> list[Column]:
    """Build aggregate expressions for the confusion counts and class 1 precision and recall."""
    counts = _confusion_counts(condition)
    true_pos = counts["true_pos"]
    return [
        *(count.alias(name) for name, count in counts.items()),
        ratio_or_zero(true_pos, true_pos + counts["false_pos"]).alias("precision"),
        ratio_or_zero(true_pos, true_pos + counts["false_neg"]).alias("recall"),
    ]


def classification_metrics_by_group(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute confusion counts, precision, recall and log loss for each value of `group_col`."""
    loss = F.avg(log_loss(F.col("prob"))).alias("log_loss")
    return scored.groupBy(group_col).agg(*_positive_class_metrics(F.lit(True)), loss)


def split_precision_recall(
    scored: DataFrame, splits: Sequence[str] = ("val", "test")
) -> DataFrame:
    """Compute confusion counts, precision and recall for each named split, including empty ones."""
    split_summaries = [
        F.struct(
            F.lit(name).alias("split"), *_positive_class_metrics(F.col("split") == name)
        )
        for name in splits
    ]
    return aggregate_summary_rows(scored, split_summaries)


def class_report(scored: DataFrame) -> DataFrame:
    """Report precision, recall and F1 per observed class, macro/weighted averages and accuracy."""
    counts = scored.agg(
        *(count.alias(name) for name, count in _confusion_counts(F.lit(True)).items())
    )
    class_counts = counts.selectExpr("""stack(2,
            '0', true_neg, true_neg + false_neg, true_neg + false_pos,
            '1', true_pos, true_pos + false_pos, true_pos + false_neg
        ) AS (class, hits, predicted, support)""").where("predicted + support > 0")
    # Every report row is a weighted mean over classes. Accuracy is recall weighted by support.
    weighted_df = class_counts.selectExpr(
        "*",
        """stack(4, class, 1L, 'macro avg', 1L, 'weighted avg', support, 'accuracy', support)
        AS (line, weight)""",
    )
    is_accuracy = F.col("line") == "accuracy"
    recall = ratio_or_zero("hits", "support")
    metrics = {
        "precision": F.when(~is_accuracy, ratio_or_zero("hits", "predicted")),
        "recall": F.when(~is_accuracy, recall),
        "f1": F.when(is_accuracy, recall).otherwise(
            F.expr("2 * hits / (predicted + support)")
        ),
    }
    weighted_means = [
        (F.sum(value * F.col("weight")) / F.sum("weight")).alias(name)
        for name, value in metrics.items()
    ]
    return weighted_df.groupBy("line").agg(
        *weighted_means, F.sum("support").alias("support")
    )


def confidence_bins(
    scored: DataFrame, edges: Sequence[float] = CONFIDENCE_EDGES
) -> DataFrame:
    """Compute the row count and positive rate per probability bin, including empty bins."""

    def summarise_bin(bin_no: int, low: float, high: float) -> Column:
        label = F.when((F.col("prob") > low) & (F.col("prob") <= high), F.col("label"))
        return F.struct(
            F.lit(bin_no).alias("bin_no"),
            F.lit(float(low)).alias("bin_lo"),
            F.lit(float(high)).alias("bin_hi"),
            F.count(label).alias("row_count"),
            F.avg(label).alias("hit_rate"),
        )

    bins = enumerate(pairwise(edges), start=1)
    return aggregate_summary_rows(
        scored, [summarise_bin(bin_no, *bounds) for bin_no, bounds in bins]
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute signals, hits, precision and recall at each whole-percent threshold from 0 to 100.

    Rows are pre-aggregated by the highest threshold they exceed, so only the counts are exploded.
    """
    floor_pct = F.expr("int(floor(prob * 100))")
    candidates = (floor_pct + 1, floor_pct, floor_pct - 1)
    highest_threshold = F.coalesce(
        *(F.when(F.col("prob") > pct / 100, pct) for pct in candidates)
    )
    counts = scored.groupBy(highest_threshold.alias("highest")).agg(
        F.count("*").alias("rows"), F.sum("label").alias("positives")
    )
    placeholder_df = scored.sparkSession.sql(
        "SELECT -1 AS highest, 0L AS rows, 0L AS positives"
    )
    signals = F.expr("sum(if(highest >= threshold_pct, rows, 0))")
    hits = F.expr("sum(if(highest >= threshold_pct, positives, 0))")
    return (
        counts.unionByName(placeholder_df)
        .selectExpr("*", "explode(sequence(0, 100)) AS threshold_pct")
        .groupBy("threshold_pct")
        .agg(
            signals.alias("signals"),
            hits.alias("hits"),
            ratio_or_zero(hits, signals).alias("precision"),
            ratio_or_zero(hits, F.sum("positives")).alias("recall"),
        )
    )


def ranking_metrics(scored: DataFrame, *keys: str) -> DataFrame:
    """Compute hit rate, mean score, exact ROC AUC and log loss per key.

    AUC uses a running count of lower-scored negatives, which avoids pairwise row comparisons.
    """
    stats_by_score = scored.groupBy(*keys, "prob").agg(
        F.count("*").alias("rows"),
        F.sum("label").cast("double").alias("ones"),
        F.expr("double(count_if(label = 0))").alias("zeros"),
        F.sum(log_loss(F.col("prob"))).alias("loss"),
    )
    score_bucket = F.floor(F.col("prob") * _SCORE_BANDS)
    ranked = Series.of(checkpoint(stats_by_score), keys, ["prob"], score_bucket)
    return ranked.preceding(lower=running_sum("zeros")).aggregate(
        F.sum("rows").alias("row_count"),
        F.expr("sum(ones) / sum(rows)").alias("hit_rate"),
        F.expr("sum(prob * rows) / sum(rows)").alias("mean_prob"),
        F.expr(
            "try_divide(sum(ones * (lower + zeros / 2)), sum(ones) * sum(zeros))"
        ).alias("auc"),
        F.expr("sum(loss) / sum(rows)").alias("log_loss"),
    )
