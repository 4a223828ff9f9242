"""Evaluate the classifier across tree counts, time periods, hyperparameters and model versions."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import starmap

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.decisions import is_confident, log_loss
from wickline.functions.literals import create_literal_df
from wickline.ml.classifier import FitResult, fit_classifiers, with_probability
from wickline.ml.scoring import Ensemble
from wickline.operators.series import Series
from wickline.schemas import BAR_KEY
from wickline.settings import Boosting
from wickline.sources.folders import checkpoint


def _baseline_log_loss(fit: FitResult, df: DataFrame) -> tuple[int, float | None]:
    """Return the row count and the log loss of always predicting the training positive rate."""
    return tuple(
        df.agg(F.count("*"), F.avg(log_loss(F.lit(fit.positive_share)))).first()
    )


def loss_by_tree_count(fit: FitResult, val_df: DataFrame) -> DataFrame:
    """Return the validation log loss after each boosting round."""
    val_count, baseline_loss = _baseline_log_loss(fit, val_df)
    losses = []
    if fit.model is not None and val_count:
        losses = sorted(Ensemble.of(fit.model).summed_losses(val_df).collect())
    return create_literal_df(
        val_df.sparkSession,
        [
            (round_no, loss / val_count, val_count, baseline_loss)
            for round_no, loss in losses
        ],
        round_no="int",
        log_loss="double",
        val_rows="bigint",
        baseline_loss="double",
    )


def walk_forward_scores(
    df: DataFrame, num_blocks: int, boosting: Boosting
) -> DataFrame:
    """Score each block except the first with a model fitted on the preceding blocks."""

    def score_fold(fold: int, fit: FitResult) -> DataFrame:
        scored = with_probability(fit.model, df.where(F.col("block") == fold))
        train_rows_expr = f"bigint({fit.rows}) AS train_rows"
        return scored.selectExpr(
            *BAR_KEY, "block AS fold", "label", train_rows_expr, "prob"
        )

    folds = range(1, num_blocks)
    fits = fit_classifiers(
        [(df.where(F.col("block") < fold), boosting) for fold in folds]
    )
    return reduce(DataFrame.unionByName, map(score_fold, folds, fits))


def shortened_history_scores(
    train_series: Series, val_df: DataFrame, divisors: Sequence[int], boosting: Boosting
) -> DataFrame:
    """For each divisor, fit on the latest `1 / divisor` of each symbol's training rows, rounded up.

    Each model scores its own training rows and all validation rows.
    """
    numbered = checkpoint(train_series.numbered("row_no", "row_total").rows)

    def score(divisor: int, history: DataFrame, fit: FitResult) -> DataFrame:
        scored = with_probability(
            fit.model, history.select(val_df.columns).union(val_df)
        )
        divisor_expr = f"{divisor} AS divisor"
        train_rows_expr = f"bigint({fit.rows}) AS train_rows"
        return scored.selectExpr(
            divisor_expr, *BAR_KEY, "split", "label", train_rows_expr, "prob"
        )

    histories = [
        numbered.where(f"(row_total - 1 - row_no) * {n} < row_total") for n in divisors
    ]
    fits = fit_classifiers([(history, boosting) for history in histories])
    return reduce(DataFrame.union, map(score, divisors, histories, fits))


def compare_candidates(
    train_df: DataFrame, val_df: DataFrame, candidates: Sequence[Boosting]
) -> tuple[DataFrame, PipelineModel | None, Boosting]:
    """Return each candidate's validation loss, the best model and its hyperparameters.

    Ties are broken by the lower maximum depth, then the lower learning rate.
    """
    spark = train_df.sparkSession
    fits = fit_classifiers([(train_df, candidate) for candidate in candidates])
    val_count, baseline_loss = _baseline_log_loss(fits[0], val_df)
    models = {}
    for boosting, fit in zip(candidates, fits, strict=True):
        if fit.model is not None and val_count:
            scored = with_probability(fit.model, val_df)
            loss = scored.agg(F.avg(log_loss(F.col("prob")))).first()[0]
            models[loss, boosting.max_depth, boosting.learning_rate] = (
                fit.model,
                boosting,
            )
    best_key = min(models, default=None)
    results_df = create_literal_df(
        spark,
        [
            (
                depth,
                rate,
                fits[0].rows,
                val_count,
                loss,
                baseline_loss,
                (loss, depth, rate) == best_key,
            )
            for loss, depth, rate in models
        ],
        max_depth="int",
        learning_rate="double",
        train_rows="bigint",
        val_rows="bigint",
        val_log_loss="double",
        baseline_loss="double",
        selected="boolean",
    )
    return results_df, *models.get(best_key, (None, candidates[0]))


def evaluate_versions(
    models: Mapping[int, PipelineModel], val_df: DataFrame, threshold: float
) -> DataFrame:
    """Compute log loss, signal count and hit count per version and symbol on the same stored rows.

    A signal is a score above the threshold. A hit is a signal whose bar reached the take-profit.
    """

    def evaluate_version(version: int, model: PipelineModel | None) -> DataFrame:
        is_signal = is_confident("prob", threshold)
        grouped = with_probability(model, val_df).groupBy(
            F.lit(version).alias("version"), "symbol"
        )
        return grouped.agg(
            F.count("*").alias("val_rows"),
            F.avg(log_loss(F.col("prob"))).alias("log_loss"),
            F.count_if(is_signal).alias("signals"),
            F.count_if(is_signal & (F.col("label") == 1)).alias("hits"),
        )

    return reduce(
        DataFrame.union,
        starmap(evaluate_version, models.items()),
        evaluate_version(0, None),
    )


def select_best_version(metrics_df: DataFrame) -> int | None:
    """Return the version with the lowest total log loss across symbols, or the latest if tied."""
    losses = metrics_df.groupBy("version").agg(
        F.expr("sum(log_loss * val_rows) AS loss")
    )
    best = losses.orderBy("loss", F.desc("version")).first()
    return best.version if best else None


def rank_feature_importances(
    spark: SparkSession, model: PipelineModel | None
) -> DataFrame:
    """Rank features by their share of the total split gain, with rank 1 as the most important."""
    importances = []
    if model is not None:
        assembler, gbt_model = model.stages
        importances = zip(
            assembler.getInputCols(),
            gbt_model.featureImportances.toArray(),
            strict=True,
        )
    ranked = enumerate(sorted(importances, key=lambda pair: -pair[1]), start=1)
    rows = [(name, importance, rank) for rank, (name, importance) in ranked]
    return create_literal_df(
        spark, rows, feature="string", importance="double", importance_rank="int"
    )
