"""Distributed training and scoring for the pooled gradient-boosted tree classifier."""

import logging
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.ml.binning import bin_features
from wickline.ml.boosting import Node, TrainingProblem, train_ensembles
from wickline.ml.scoring import Ensemble
from wickline.ml.tree_files import build_mllib_model
from wickline.schemas import BAR_KEY, FEATURES
from wickline.settings import Boosting

log = logging.getLogger(__name__)

# Rows are subsampled within blocks of this size, so partitioning affects the model and must depend
# only on the data. Training runs one job per level per tree, which makes smaller tasks too costly.
_TASK_ROWS = 50_000

_ROWS_PER_CORE = 1_000_000
_MAX_CONCURRENT_FITS = 10


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its training row counts. `model` is None if either class is missing."""

    model: PipelineModel | None
    rows: int
    positives: int

    @property
    def positive_share(self) -> float:
        return self.positives / max(self.rows, 1)


def is_sampled(train_rows: Column, boosting: Boosting) -> Column:
    """Return whether a row is in the training sample, given its model's training row count."""
    return (
        F.pmod(F.xxhash64(*BAR_KEY, F.lit(boosting.seed)), train_rows)
        < boosting.max_train_rows
    )


def label_counts(train: DataFrame) -> tuple[int, int]:
    """Return the total row count and the number of rows with label 1."""
    return tuple(train.selectExpr("count(*)", "count_if(label = 1)").first())


def fit_classifier(train: DataFrame, boosting: Boosting) -> FitResult:
    """Fit a classifier on a stored or checkpointed DataFrame with features and a `label`.

    Rows are repartitioned and sorted by key, so the model is independent of storage layout and
    cluster size.
    """
    return fit_classifiers([(train, boosting)])[0]


def fit_classifiers(fit_specs: Sequence[tuple[DataFrame, Boosting]]) -> list[FitResult]:
    """Fit multiple classifiers together, using only as many passes as the longest fit needs.

    The results match calling `fit_classifier` on each input separately.
    """
    spark = fit_specs[0][0].sparkSession
    rows_per_fit = fit_specs[0][1].max_train_rows
    prepared = run_concurrently(
        spark, lambda pair: _prepare_problem(*pair), fit_specs, rows_per_fit
    )
    problems = [problem for problem, _, _ in prepared if problem]
    trained = (
        list(zip(problems, train_ensembles(problems, _TASK_ROWS), strict=True))
        if problems
        else []
    )
    models = iter(
        run_concurrently(spark, lambda pair: _build_pipeline_model(*pair), trained, 0)
    )
    return [
        FitResult(next(models) if problem else None, *counts)
        for problem, *counts in prepared
    ]


def _prepare_problem(
    train: DataFrame, boosting: Boosting
) -> tuple[TrainingProblem | None, int, int]:
    row_count, positives = label_counts(train)
    if positives in (0, row_count):
        return None, row_count, positives
    sample_size = min(row_count, boosting.max_train_rows)
    min_leaf_rows = min(
        boosting.min_leaf_rows, math.ceil(boosting.min_leaf_share * sample_size)
    )
    num_blocks = math.ceil(sample_size / _TASK_ROWS)
    sample_df = train.where(is_sampled(F.lit(row_count), boosting))
    partitioned_df = sample_df.repartition(num_blocks, *BAR_KEY).sortWithinPartitions(
        *BAR_KEY
    )
    return (
        TrainingProblem(
            bin_features(partitioned_df, boosting.seed), boosting, min_leaf_rows
        ),
        row_count,
        positives,
    )


def _build_pipeline_model(
    problem: TrainingProblem, trees: Sequence[Sequence[Node]]
) -> PipelineModel:
    if all(len(nodes) == 1 for nodes in trees):
        row_count = sum(problem.rows.sizes.values())
        log.warning(
            "No tree splits these %d rows, so the model scores every row alike",
            row_count,
        )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return PipelineModel([assembler, build_mllib_model(problem, trees)])


def with_probability(
    model: PipelineModel | None, rows: DataFrame, name: str = "prob"
) -> DataFrame:
    """Add the positive-class probability to a batch or streaming DataFrame of features.

    Returns an empty DataFrame if `model` is None.
    """
    if model is None:
        return rows.withColumn(name, F.lit(0.0)).where(F.lit(False))
    return rows.select(*rows.columns, Ensemble.of(model).probability().alias(name))


def run_concurrently[Item, Result](
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Sequence[Item],
    rows_each: int,
) -> list[Result]:
    """Run `work` on independent items of about `rows_each` rows in a pool sized to the cluster.

    Run sequentially, small workloads would leave most cores idle between Spark jobs.
    """
    capacity = (
        spark.sparkContext.defaultParallelism * _ROWS_PER_CORE // max(rows_each, 1)
    )
    with ThreadPoolExecutor(min(max(capacity, 1), _MAX_CONCURRENT_FITS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]
