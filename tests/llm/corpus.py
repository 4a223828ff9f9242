"""Small synthetic corpora and helpers for the tests."""

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "a",
    "  two  spaces \t\n\n and\x0b\x0ca\r\nbreak  ",
    "1234 5678 !!",
    "naïve café, Straße: 你好，世界。 🙂🙃 \U0010fffd",
    "no\xa0break   wide\x85 space\xa0 \n",
    "nul\x00byte ▁mark <s> </s> <unk> <0x41> �",
    "it's  <|endoftext|> isn't<|endoftext|>  'll .'s",
    "x" * 5000,
    " " * 100,
    "long words again. " * 20_000,
]


def random_words(seed: int, count: int, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": pa.array(texts, "string")})
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns with a type that no operator expects, to test name collisions."""
    return df.selectExpr("*", *(f"array('clash') AS `{name}`" for name in names))


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols or ["doc_id"]])
        .to_pylist()
    )


def load_sample_table(table: str) -> list[dict]:
    return pq.read_table(f"{data_dir('sf0.01')}/{table}.parquet").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_udf_or_shuffle(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
