"""Import single-symbol candle files into the multi-symbol candle table."""

import hashlib
from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.schemas import BAR_KEY, BAR_VALUES
from wickline.sources.folders import exists
from wickline.sources.formats import build_file_writer
from wickline.sources.tables import read_validated_parquet

_NANOS_SETTING = "spark.sql.legacy.parquet.nanosAsLong"
_MAX_CONCURRENT_FOOTER_READS = 16
_PARTITION_COLUMN = "symbol_hash"


def read_symbol_files(
    spark: SparkSession,
    paths_by_symbol: Mapping[str, str],
    time_column: str = "timestamp",
) -> DataFrame:
    """Read one Parquet file per symbol into the candle table schema.

    Timestamps may be in milliseconds, microseconds or nanoseconds. Files with the same schema share
    one scan, and missing or mistyped columns fail fast. Spark needs a session config to read
    nanoseconds, so the result is bound to a copy of the caller's session.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set(_NANOS_SETTING, "true")
    files_by_schema = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        footers = pool.map(
            partial(_get_file_uri_and_schema, spark), paths_by_symbol.values()
        )
        for (symbol, path), (uri, schema) in zip(
            paths_by_symbol.items(), footers, strict=True
        ):
            files_by_schema[schema].append(
                {"symbol": symbol, "path": path, "address": uri}
            )

    def read_file_group(schema: str, files: list[dict[str, str]]) -> DataFrame:
        is_nanos = f" {time_column} (TIMESTAMP(NANOS" in schema
        columns = dict.fromkeys(BAR_VALUES, "double")
        columns[time_column] = "bigint" if is_nanos else "timestamp"
        stored_df = read_validated_parquet(
            session, sorted({file["path"] for file in files}), columns
        )
        quoted_time = f"`{time_column}`"
        ts_expr = (
            f"timestamp_micros(({quoted_time} - pmod({quoted_time}, 1000)) div 1000)"
            if is_nanos
            else quoted_time
        )
        bars_df = stored_df.selectExpr(
            "_metadata.file_path AS address", f"{ts_expr} AS ts", *BAR_VALUES
        )
        # Safe to broadcast: the file list was passed as an argument, so it fits in memory.
        symbols_df = F.broadcast(session.createDataFrame(pa.Table.from_pylist(files)))
        return bars_df.join(symbols_df, "address").select(*BAR_KEY, *BAR_VALUES)

    return reduce(
        DataFrame.unionByName,
        (read_file_group(*group) for group in files_by_schema.items()),
    )


def replace_symbols(path: str, symbols: list[str], bars_df: DataFrame) -> None:
    """Overwrite the stored bars for `symbols` with `bars_df`, which should be checkpointed.

    The table is partitioned by symbol hash, so any symbol gives a valid directory name on any file
    system. Partitions of other symbols are neither read nor written.
    """
    spark = bars_df.sparkSession
    placeholder_path = f"{path}/{_PARTITION_COLUMN}=none"
    # An always-empty partition identifies the layout and preserves the schema of an empty table.
    if not exists(spark, placeholder_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} holds a table that was not made by importing files"
            )
        build_file_writer(bars_df.limit(0), "parquet").save(placeholder_path)
    partition_expr = F.concat(F.lit("h"), F.sha2("symbol", 256)).alias(
        _PARTITION_COLUMN
    )
    rebalanced_df = bars_df.select("*", partition_expr).hint(
        "rebalance", _PARTITION_COLUMN
    )
    writer = build_file_writer(
        rebalanced_df.sortWithinPartitions(_PARTITION_COLUMN, "ts"), "parquet"
    )
    writer.option("partitionOverwriteMode", "dynamic").save(
        path, partitionBy=_PARTITION_COLUMN
    )
    written_symbols = {
        symbol for (symbol,) in bars_df.select("symbol").distinct().collect()
    }
    for symbol in set(symbols) - written_symbols:
        partition_path = (
            f"{path}/{_PARTITION_COLUMN}=h{hashlib.sha256(symbol.encode()).hexdigest()}"
        )
        build_file_writer(bars_df.limit(0), "parquet").save(partition_path)


def _get_file_uri_and_schema(spark: SparkSession, path: str) -> tuple[str, str]:
    """Return the file's URI as reported by `_metadata.file_path`, and its Parquet footer schema."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsc.hadoopConfiguration()
    qualified_path = (
        hadoop_path(path).getFileSystem(hadoop_conf).makeQualified(hadoop_path(path))
    )
    footer = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        hadoop_conf, qualified_path
    )
    uri = hadoop_path(qualified_path.toString()).toUri().toString()
    return uri, footer.getFileMetaData().getSchema().toString()
