import math
from itertools import combinations

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    records,
    load_sample_table,
    with_conflicting_columns,
)
from wickline.llm.fingerprints import (
    MAX_DIFFERENCE,
    difference,
    fingerprint_similarity,
    with_fingerprint,
)
from wickline.llm.queries import fingerprint_documents


def plain_digest(text: str | None) -> str:
    """Compute the reference fingerprint in pure Python, hashing one byte triplet at a time."""
    raw, counts = (text or "").encode(), [0] * 128
    padded = bytes(4) + raw + bytes(4)
    for salt, (second, third) in enumerate(combinations(range(1, 5), 2), start=1):
        for i in range(len(raw) + 4):
            code = int.from_bytes(
                [salt, padded[i], padded[i + second], padded[i + third]]
            )
            code = code * 0x9E3779B1 % 2**32
            counts[(code ^ code >> 15) * 0x85EBCA6B % 2**32 >> 25] += 1
    quartiles = [sorted(counts)[rank] for rank in (31, 63, 95)]
    ratios = "".join(
        f"{15 * quartile // max(quartiles[2], 1):x}" for quartile in quartiles[:2]
    )
    quartile_codes = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    return (
        f"{int(4 * math.log2(len(raw) + 1)):02x}{ratios}{int(quartile_codes, 4):064x}"
    )


def reference_distance(left: str, right: str) -> int:
    def abs_diff(field: slice) -> int:
        return abs(int(left[field], 16) - int(right[field], 16))

    left_codes, right_codes = (
        [int(digest[4:], 16) >> 2 * n & 3 for n in range(128)]
        for digest in (left, right)
    )
    body_distance = sum(
        (0, 1, 2, 6)[abs(a - b)] for a, b in zip(left_codes, right_codes, strict=True)
    )
    header_distance = min(6 * abs_diff(slice(0, 2)), 96) + 4 * (
        abs_diff(slice(2, 3)) + abs_diff(slice(3, 4))
    )
    return min(header_distance + body_distance, MAX_DIFFERENCE)


def compute_fingerprints(spark, texts) -> list[str]:
    return [
        row["fingerprint"]
        for row in records(with_fingerprint(make_documents_df(spark, texts)))
    ]


def test_fingerprints_match_reference_regardless_of_adjacent_rows(spark):
    expected = [plain_digest(text) for text in EDGE_CASE_TEXTS]
    assert compute_fingerprints(spark, EDGE_CASE_TEXTS * 3) == expected * 3
    assert compute_fingerprints(spark, EDGE_CASE_TEXTS[::-1]) == expected[::-1]
    assert expected[0] == expected[1] != expected[2]


def test_sample_documents_match_reference_fingerprints(spark, supplied_dir):
    docs = load_sample_table("documents")
    actual = dict(fingerprint_documents(spark, supplied_dir).collect())
    assert len(actual) == len(docs)
    assert all(actual[doc["doc_id"]] == plain_digest(doc["text"]) for doc in docs[::10])


def test_distances_match_reference_and_are_bounded(spark):
    digests = [*map(plain_digest, EDGE_CASE_TEXTS[:-1]), "0" * 68, "f" * 68]
    pairs = [(left, right) for left in digests for right in digests]
    pairs_df = spark.createDataFrame([*pairs, (digests[0], None)], "a string, b string")
    result_df = pairs_df.select(
        difference(F.col("a"), F.col("b")),
        fingerprint_similarity(F.col("a"), F.col("b")),
    )
    *scores, null_scores = map(tuple, result_df.collect())
    expected = [reference_distance(*pair) for pair in pairs]
    assert scores == [
        (distance, 1 - distance / MAX_DIFFERENCE) for distance in expected
    ]
    assert (min(expected), max(expected), null_scores) == (
        0,
        MAX_DIFFERENCE,
        (None, None),
    )


def test_edited_text_is_closer_to_original_than_unrelated_text(spark):
    texts = sorted(
        {
            doc["text"]
            for doc in load_sample_table("documents")
            if len(doc["text"]) > 300
        }
    )
    original = compute_fingerprints(spark, texts)
    edited = compute_fingerprints(
        spark, [text[: len(text) * 9 // 10] + " and so on" for text in texts]
    )
    triplets = zip(original, edited, original[7:], strict=False)
    is_closer = [
        reference_distance(a, b) < reference_distance(a, c) for a, b, c in triplets
    ]
    assert sum(is_closer) > 0.99 * len(is_closer)


def test_columns_pass_through_without_a_shuffle(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["a"]), "Fingerprint", "other"
    )
    result_df = with_fingerprint(docs)
    assert result_df.first() == (0, "a", ["clash"], plain_digest("a"))
    assert "Exchange" not in get_executed_plan(result_df)
    assert with_fingerprint(docs.limit(0)).isEmpty()
