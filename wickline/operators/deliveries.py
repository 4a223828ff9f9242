"""Reconcile a signal log and its alerts against the expected log lines."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.decisions import is_confident

_OUTPUTS = ("lines", "alerts")


def delivery_counts(
    expected: DataFrame, lines: DataFrame, alerts: DataFrame, threshold: float
) -> DataFrame:
    """Return each distinct line with its expected and actual counts in the log and the alerts.

    Null equals null and NaN equals NaN. The three tables are unioned and aggregated once on all
    columns, so neither a high-volume symbol nor a heavily duplicated line causes task skew.
    """
    sides = {"due": expected, "lines": lines, "alerts": alerts}
    tagged_dfs = (
        df.select(*expected.columns, F.lit(name).alias("side"))
        for name, df in sides.items()
    )
    is_expected = F.count_if(F.col("side") == "due") > 0
    is_alert_expected = is_expected & is_confident("probability", threshold)
    grouped = reduce(DataFrame.union, tagged_dfs).groupBy(*expected.columns)
    return grouped.agg(
        is_expected.cast("bigint").alias("lines_due"),
        is_alert_expected.cast("bigint").alias("alerts_due"),
        *(
            F.count_if(F.col("side") == name).alias(f"{name}_found")
            for name in _OUTPUTS
        ),
    )


def delivery_mismatches(counts: DataFrame) -> DataFrame:
    return counts.where("lines_found != lines_due OR alerts_found != alerts_due")


def delivery_summary(counts: DataFrame) -> DataFrame:
    """Count the expected, missing, duplicate and unexpected lines and alerts per symbol.

    `*_repeated` counts every copy after the first. `*_unfounded` counts unexpected deliveries.
    """

    def build_metrics(name: str) -> list[Column]:
        expected = F.col(f"{name}_due")
        actual = F.col(f"{name}_found")
        return [
            F.sum(expected).alias(f"{name}_due"),
            F.count_if(actual < expected).alias(f"{name}_missing"),
            F.sum(F.greatest(actual - 1, F.lit(0))).alias(f"{name}_repeated"),
            F.count_if((actual > 0) & (expected == 0)).alias(f"{name}_unfounded"),
        ]

    return counts.groupBy("symbol").agg(
        *(metric for name in _OUTPUTS for metric in build_metrics(name))
    )
