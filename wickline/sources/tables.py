"""Batch and streaming readers for the input tables.

Each table is stored at `<data_dir>/<name>.parquet`, as either a single file or a directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.schemas import TABLE_SCHEMAS, to_ddl
from wickline.settings import Pace
from wickline.sources.folders import is_file


class SchemaError(ValueError):
    """A required column is missing or has the wrong data type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _get_column_types(df: DataFrame) -> dict[str, str]:
    """Map column names to types, treating `timestamp_ntz` as `timestamp` (read as UTC)."""
    return {
        name: dtype.replace("timestamp_ntz", "timestamp") for name, dtype in df.dtypes
    }


def read_validated_parquet(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: dict[str, str],
    optional: Sequence[str] = (),
    base_path: str | None = None,
) -> DataFrame:
    """Read required and available optional columns from a Parquet table or same-schema files.

    Fails fast if a required column is missing or has the wrong type. When reading individual files
    of a table, pass its root as `base_path` so that partition columns are discovered.
    """
    paths = [path] if isinstance(path, str) else path
    options = {"basePath": base_path} if base_path else {}
    stored_df = spark.read.options(**options).parquet(*paths)
    actual_types = _get_column_types(stored_df)
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in columns.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{paths[0]}: {'; '.join(errors)}")
    read_schema = columns | {
        name: actual_types[name] for name in optional if name in actual_types
    }
    if stored_df.dtypes == list(read_schema.items()):
        return stored_df
    return (
        spark.read.options(**options)
        .schema(to_ddl(read_schema))
        .parquet(*paths)
        .select(*read_schema)
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return read_validated_parquet(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], optional
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, pace: Pace = Pace()
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return reader.parquet(path).select(*TABLE_SCHEMAS[name])
