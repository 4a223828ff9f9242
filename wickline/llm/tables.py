"""Schemas and a reader for the text tables in a data directory, plus tokenizer file paths."""

import os

from pyspark.sql import DataFrame, SparkSession

from wickline.sources.tables import table_path

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


def read_text_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table (default: all declared), cast to their declared types."""
    df = spark.read.parquet(table_path(data_dir, name))
    column_types = TABLES[name]
    return df.select(
        *(df[column].cast(column_types[column]) for column in columns or column_types)
    )


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
