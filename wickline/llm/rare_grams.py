"""Prefix filtering to separate near-duplicate candidates from texts that only share a template.

With n-grams sorted by ascending frequency, two texts with Jaccard similarity `t` must share an
n-gram in the first `1 - t` of both, and in the first `(1 - t) / (1 + t)` of the shorter text. This
is the prefix filter of Xiao, Wang, Lin and Yu (2008). Template n-grams are frequent and sort last,
so a shared template does not produce candidate pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.arrays import lengths_to_offsets
from wickline.llm.components import connected_components
from wickline.llm.minhash import pad_for_ngrams
from wickline.llm.tasks import with_computed_columns
from wickline.llm.words import Words, hash_ngrams
from wickline.sources.folders import checkpoint_with_file_packing

_ROUNDING_TOLERANCE = 1e-6


def find_candidate_clusters(
    texts: DataFrame, ngram_size: int, threshold: float
) -> DataFrame:
    """Map each `node` to a cluster `root`, so texts that meet the Jaccard threshold share a root.

    Roots are omitted from the output, as are texts with no candidate match.
    """

    def extract_distinct_ngrams(batch: pa.Array) -> list[pa.Array]:
        words = Words.of(batch)
        padded, starts, counts = pad_for_ngrams(words, words.hashes, ngram_size)
        hashes = hash_ngrams(padded, ngram_size)[starts].view(np.int64)
        unique_hashes = [
            np.unique(text_hashes)
            for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1])
        ]
        return [pa.array(unique_hashes, pa.list_(pa.int64()))]

    def is_in_prefix(overlap: float) -> Column:
        """Check that at least an `overlap` fraction of the text's n-grams sort at or after this one."""
        return F.col("from_last") >= overlap * F.col("size") - _ROUNDING_TOLERANCE

    ngram_sets = with_computed_columns(
        texts, "text", extract_distinct_ngrams, "grams array<bigint>", keep_input=False
    )
    postings = checkpoint_with_file_packing(ngram_sets).selectExpr(
        "node", "size(grams) size", "explode(grams) gram"
    )
    shared_ngrams = checkpoint_with_file_packing(
        postings.groupBy("gram").count().where("count > 1")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "gram")
    )
    prefixes = checkpoint_with_file_packing(
        postings.join(shared_ngrams, "gram")
        .withColumn("from_last", frequency_rank)
        .where(is_in_prefix(threshold))
        .select(
            "node", "gram", is_in_prefix(2 * threshold / (1 + threshold)).alias("leads")
        )
    )
    representatives = (
        prefixes.where("leads").groupBy("gram").agg(F.min("node").alias("head"))
    )
    return connected_components(
        prefixes.join(checkpoint_with_file_packing(representatives), "gram")[
            "node", "head"
        ]
    )
