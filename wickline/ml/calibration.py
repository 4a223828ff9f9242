"""Calibrate scores to observed hit rates with isotonic regression."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.sources.folders import checkpoint


def fit_calibration(scored_df: DataFrame) -> PipelineModel | None:
    """Fit a non-decreasing mapping of `prob` that minimises squared error against `label`.

    Rows are first aggregated by score, so a very common score becomes one weighted point. Returns
    None for empty input.
    """
    aggregations = F.avg("label").alias("hit_rate"), F.count("*").cast("double").alias(
        "rows"
    )
    hit_rates_df = checkpoint(scored_df.groupBy("prob").agg(*aggregations))
    if hit_rates_df.isEmpty():
        return None
    column_params = {
        "labelCol": "hit_rate",
        "weightCol": "rows",
        "predictionCol": "calibrated",
    }
    return PipelineModel(
        [IsotonicRegression(featuresCol="prob", **column_params).fit(hit_rates_df)]
    )


def apply_calibration(
    calibrator: PipelineModel | None, scored_df: DataFrame
) -> DataFrame:
    """Add `calibrated`, interpolating linearly between fitted scores and clamping outside them.

    Returns an empty DataFrame if `calibrator` is None.
    """
    if calibrator is None:
        return scored_df.withColumn("calibrated", F.lit(0.0)).where(F.lit(False))
    return calibrator.transform(scored_df).withColumn(
        "calibrated", F.least("calibrated", F.lit(1.0))
    )
