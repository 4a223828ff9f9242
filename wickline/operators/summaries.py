"""Summary reports with a fixed set of output rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_summary_rows(
    df: DataFrame, lines: Iterable[Column], *keys: str
) -> DataFrame:
    """Return one row per group and aggregate struct in `lines`, using a single aggregation.

    Input rows are not duplicated, and a summary row appears even if no input row contributes to it.
    """
    return (
        df.groupBy(*keys)
        .agg(F.array(*lines).alias("lines"))
        .select(*keys, F.inline("lines"))
    )
