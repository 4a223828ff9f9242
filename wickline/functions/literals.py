"""Build small tables, such as parameter grids, from literal expressions."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.schemas import to_ddl


def explode_literal_rows(rows: Iterable[Sequence], **columns: str) -> Column:
    """Explode each input row into one row per entry in `rows`, with the given columns.

    The rows become a single literal in the query plan, so a parameter sweep needs no join.
    """
    rows_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    return F.inline(F.from_json(F.lit(rows_json), f"array<struct<{to_ddl(columns)}>>"))


def empty_table(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    """Create a DataFrame the optimiser knows is empty, so joins against it are eliminated."""
    nulls = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    ]
    return spark.range(0).selectExpr(*nulls).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], **columns: str
) -> DataFrame:
    """Create a small DataFrame with the given columns from rows computed outside Spark."""
    return spark.range(0, 1, numPartitions=1).select(
        explode_literal_rows(rows, **columns)
    )
