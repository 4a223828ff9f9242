"""Reader and writer options for lossless Parquet and CSV round trips."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}

# Prices have few digits, so zstd compresses them much better than Spark's default codec.
_PARQUET_CODEC = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


def build_file_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Return an overwrite-mode writer that replaces the entire target folder."""
    writer = df.write.format(file_format).mode("overwrite")
    if file_format == "csv":
        return writer.options(
            **_CSV_OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    # Computed doubles rarely repeat, and attempting dictionary encoding doubles the write time.
    double_cols = (name for name, dtype in df.dtypes if dtype == "double")
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False for name in double_cols
    }
    return writer.options(
        **encoding_options, **_PARQUET_CODEC, partitionOverwriteMode="static"
    )


def configure_file_reader[Reader: (DataFrameReader, DataStreamReader)](
    reader: Reader, file_format: str
) -> Reader:
    reader = reader.format(file_format)
    if file_format == "csv":
        # With a nullValue absent from the data, an unquoted empty field is null and "" stays empty.
        return reader.options(**_CSV_OPTIONS, multiLine=True, nullValue="\0")
    return reader
