"""Models trained together in shared passes must match models fitted individually by MLlib."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.market import append_table_file, minute_timestamps, random_walk_candles
from tests.support import FEW_TREES, count_spark_jobs, to_pandas
from wickline import Boosting, Grid
from wickline.ml import boosting, classifier
from wickline.ml.classifier import fit_classifier, fit_classifiers, with_probability
from wickline.plans import models, research
from wickline.schemas import BAR_KEY, FEATURES


@pytest.fixture(scope="module")
def rows(spark):
    """Generate random features, some low-cardinality or constant, and a label based on two."""
    feature_cols = {name: F.randn(100 * i) for i, name in enumerate(FEATURES)}
    feature_cols |= {
        "atr_7": F.lit(1.0),
        "rsi_9": F.round(F.randn(7) * 9),
        "vol_spike": F.expr("id % 2"),
    }
    keys_df = spark.range(0, 12_000, 1, 2).selectExpr(
        "id", "'X' symbol", "timestamp_seconds(id) ts"
    )
    label = F.expr("int(rsi_5 > 1 OR rsi_9 > 20 * randn(3))")
    return (
        keys_df.withColumns(feature_cols).withColumn("label", label).localCheckpoint()
    )


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    return append_table_file(
        tmp_path_factory.mktemp("market"),
        "candles",
        random_walk_candles("X", minute_timestamps(900)),
    )


def fit_mllib_model(
    train_df: DataFrame, num_partitions: int, params: Boosting
) -> PipelineModel:
    gbt = GBTClassifier(
        maxIter=params.trees,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        subsamplingRate=params.row_share,
        featureSubsetStrategy=str(params.feature_share),
        minInstancesPerNode=params.min_leaf_rows,
        seed=params.seed,
    )
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), gbt]
    partitioned_df = train_df.repartition(
        num_partitions, *BAR_KEY
    ).sortWithinPartitions(*BAR_KEY)
    return Pipeline(stages=stages).fit(partitioned_df.localCheckpoint())


def assert_fits_share_spark_jobs(spark, job, input_dir: str, **options) -> None:
    """Assert that 12 extra depth-1 trees add about 12 Spark jobs, regardless of model count."""
    stump_params = (Boosting(trees=num_trees, max_depth=1) for num_trees in (1, 13))
    runs = (
        partial(job, spark, input_dir, boosting=params, **options)
        for params in stump_params
    )
    small_fit_jobs, large_fit_jobs = (count_spark_jobs(spark, run) for run in runs)
    assert large_fit_jobs - small_fit_jobs < 24


def test_models_trained_in_shared_passes_match_mllib(rows, monkeypatch):
    monkeypatch.setattr(classifier, "_TASK_ROWS", 4000)
    monkeypatch.setattr(boosting, "_CACHE_PASSES", 5)
    monkeypatch.setattr(boosting, "_CHECKPOINT_PASSES", 10)
    other_params = replace(
        FEW_TREES, trees=3, max_depth=3, learning_rate=0.1, seed=7, row_share=0.5
    )
    fit_specs = [(rows, FEW_TREES), (rows.where("id < 3000"), other_params)]
    single_class_fit, *fits = fit_classifiers(
        [(rows.where("label = 1"), FEW_TREES), *fit_specs]
    )
    assert single_class_fit.model is None
    for (train_df, params), num_partitions, fit in zip(
        fit_specs, (3, 1), fits, strict=True
    ):
        mllib_model = fit_mllib_model(train_df, num_partitions, params)
        predictions = to_pandas(
            with_probability(mllib_model, with_probability(fit.model, rows), "expected")
        )
        assert (predictions.prob - predictions.expected).abs().max() < 1e-12
        actual, expected = (
            model.stages[1].featureImportances for model in (fit.model, mllib_model)
        )
        assert actual.toArray() == pytest.approx(expected.toArray())


@pytest.mark.parametrize("name", ["label", "rsi_5"])
def test_rejects_training_rows_with_nulls(rows, name):
    with pytest.raises(Exception, match="finite features and a label of 0 or 1"):
        fit_classifier(
            rows.withColumn(name, F.expr(f"if(id = 5, NULL, {name})")), FEW_TREES
        )


def test_parameter_sweep_models_share_spark_jobs(spark, market):
    grid = Grid(take_profits=(0.001, 0.0015, 0.002))
    assert_fits_share_spark_jobs(spark, research.parameter_sweep, market, grid=grid)


def test_tuning_candidates_share_spark_jobs(spark, market):
    options = {"max_depths": (1,), "learning_rates": (0.05, 0.1, 0.2)}
    assert_fits_share_spark_jobs(spark, models.tune_classifier, market, **options)


def test_walk_forward_folds_share_spark_jobs(spark, market):
    assert_fits_share_spark_jobs(
        spark, models.walk_forward_validation, market, blocks=4
    )


def test_learning_curve_models_share_spark_jobs(spark, market):
    assert_fits_share_spark_jobs(
        spark, models.learning_curve, market, divisors=(3, 2, 1)
    )
