"""Five common document quality filters, as flags whose overlap `filter_audit` can count."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.expressions import columns_except, compute_once
from wickline.sources.folders import checkpoint_with_file_packing

QUALITY_FLAGS = ("too_short", "repetitive", "shouting", "has_symbols", "is_copy")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class QualityThresholds:
    """Limits on word count, distinct words and uppercase A-Z, and a regex of disallowed symbols."""

    min_words: int = 100
    min_distinct_percent: int = 80
    max_capitals_percent: int = 10
    symbols: str = "[#$%&*|]"


def with_quality_flags(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Replace each full `text` with the `QUALITY_FLAGS` columns. Only its SHA-256 is shuffled.

    `is_copy` is set if a document with a smaller `doc_id` has the same text. Duplicate rows thus get
    the same flags, and a row with a null id is never a copy or the original of one. Null text is
    treated as empty. Returns one row per input row; existing flag columns are replaced.
    """
    text = F.coalesce("text", F.lit(""))

    def compute_word_flags(words: Column) -> Column:
        word_count, distinct_count = (
            F.size(array).cast("bigint") for array in (words, F.array_distinct(words))
        )
        return F.struct(
            (word_count < thresholds.min_words).alias("too_short"),
            (100 * distinct_count < thresholds.min_distinct_percent * word_count).alias(
                "repetitive"
            ),
        )

    length = F.length(text).cast("bigint")
    uppercase_count = F.length(F.regexp_replace(text, "[^A-Z]++", "")).cast("bigint")
    flagged = checkpoint_with_file_packing(
        docs.select(
            F.struct(*columns_except(docs, "text", *QUALITY_FLAGS)).alias("others"),
            "doc_id",
            F.unhex(F.sha2(text, 256)).alias("digest"),
            compute_once(
                F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), compute_word_flags
            ).alias("words"),
            (100 * uppercase_count > thresholds.max_capitals_percent * length).alias(
                "shouting"
            ),
            text.rlike(thresholds.symbols).alias("has_symbols"),
        )
    )
    # Join on id as well as digest to avoid skew: a large duplicate group spreads over all tasks.
    originals = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(1).alias("first")
    )
    is_copy = "doc_id IS NOT NULL AND first IS NULL AS is_copy"
    joined = flagged.join(originals, ["doc_id", "digest"], "left")
    return joined.selectExpr("others.*", "words.*", "shouting", "has_symbols", is_copy)
