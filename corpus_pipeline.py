"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last return the columns of the documents table and drop any others. Every stage handles empty
input, and very long texts are processed in full without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.jaccard_join import drop_near_duplicates
from wickline.llm.language import fit_language_model, filter_by_language_score
from wickline.llm.packing import pack_documents
from wickline.llm.repeated_passages import remove_repeated_passages
from wickline.llm.tables import (
    BYTE_TOKENIZER_FILE,
    TABLES,
    read_text_table,
    tokenizer_file,
)
from wickline.sources.workspace import Workspace

COLUMNS = list(TABLES["documents"])


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and write its predictions to `lang`.

    Drops texts that are null, contain no letters, are mostly in a script unseen in training, or
    have no confident prediction. Duplicate rows get the same result. If no document is labelled,
    only texts without letters are dropped.
    """
    return filter_by_language_score(docs.select(COLUMNS), fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id in each cluster.

    Rows with a null or blank text or a null id are retained without being clustered. Identical
    rows with a non-null id are deduplicated to one row.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 20 or more words that occurred earlier, and recompute `n_chars`.

    All rows are retained, even if their text becomes empty. Null texts remain null.
    """
    deduped_df = remove_repeated_passages(docs.select(COLUMNS))
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduped_df.withColumn("n_chars", n_chars).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows into 1024-token sequences, returning chunks with their token ids.

    A null or empty text produces only the end-of-text token.
    """
    chunks_df = pack_documents(docs, tokenizer_file(BYTE_TOKENIZER_FILE))
    return chunks_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order, writing each result to Parquet as input for the next stage."""
    workspace = Workspace(spark, output_dir)
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.store(name, stage(spark, docs, sf_dir))
    return docs
