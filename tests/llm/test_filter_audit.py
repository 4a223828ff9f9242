import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql
from wickline.llm.filter_audit import (
    audit_filters,
    positional_popcounts,
    survival_bitmask,
)
from wickline.llm.queries import FILTER_INTERACTIONS_SQL, measure_filter_interactions
from wickline.llm.text_faults import QUALITY_FLAGS, with_quality_flags


def reference_audit(
    rows: list[tuple[str | None, str, bool | None]], names: str
) -> list[tuple]:
    """Apply every permutation of the filters to (partition, failed filters, label) rows."""
    audit_rows, totals = [], Counter()
    for partition in {row[0] or "" for row in rows}:
        partition_rows = [row[1:] for row in rows if (row[0] or "") == partition]
        for order in permutations(names):
            remaining = partition_rows
            for step, name in enumerate(order, start=1):
                dropped_labels = [
                    label for failures, label in remaining if name in failures
                ]
                remaining = [row for row in remaining if name not in row[0]]
                redundant = sum(
                    name in failures for failures, _ in partition_rows
                ) - len(dropped_labels)
                unique = sum(failures == name for failures, _ in partition_rows)
                counts = (
                    len(remaining),
                    len(dropped_labels),
                    redundant,
                    unique,
                    dropped_labels.count(True),
                )
                audit_rows.append((partition, ",".join(order), step, *counts, name))
                totals[partition, name] += len(dropped_labels)
    return sorted((*row, totals[row[0], name], name) for *row, name in audit_rows)


def test_sample_documents_match_reference_sql(spark, supplied_dir):
    expected = run_sql(FILTER_INTERACTIONS_SQL, supplied_dir)
    assert expected.num_rows == 4 * 120 * 5
    assert_same_rows(measure_filter_interactions(spark, supplied_dir), expected)


def test_edge_case_documents_match_reference_sql(cramped_spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 2
    rows = [(n or None, text, ("en", None, "")[n % 3]) for n, text in enumerate(texts)]
    docs = cramped_spark.createDataFrame(
        rows + rows[:5], "doc_id bigint, text string, lang string"
    )
    with_conflicting_columns(docs, "good", "part", "word").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    label_rows = [(n, (1, 0, None)[n % 3], (None, 1)[n % 2]) for n in range(3, 99)]
    labels_df = cramped_spark.createDataFrame(
        label_rows, "doc_id bigint, quality int, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    expected = run_sql(FILTER_INTERACTIONS_SQL, tmp_path)
    labels_df.write.mode("append").parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        measure_filter_interactions(cramped_spark, str(tmp_path)), expected
    )


@pytest.mark.parametrize("names", ["v", "vwx", "vwxyz"])
def test_audit_matches_sequential_filtering_for_every_permutation(cramped_spark, names):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + [None, "", f"rare {i % 3}"]),
            "".join(name for name in names if rng.random() < 0.3),
            rng.choice([True, False, None]),
        )
        for i in range(900)
    ]
    docs = cramped_spark.createDataFrame(
        rows, "source string, fails string, good boolean"
    )
    docs = with_conflicting_columns(docs, "part", "word", "label_0", "counts", "step")
    filters = {name: F.when(F.col("fails").contains(name), True) for name in names}
    result_df = audit_filters(docs, filters, F.col("source"), {"good": F.col("good")})
    assert sorted(map(tuple, result_df.collect())) == reference_audit(rows, names)


def test_audit_allows_unlabelled_or_empty_input_and_rejects_too_many_filters(spark):
    docs = spark.range(3)
    is_odd = F.col("id") % 2 == 1
    assert audit_filters(docs, {"odd": is_odd}, F.lit(None)).collect() == [
        ("", "odd", 1, 2, 1, 0, 1, 1, "odd")
    ]
    assert audit_filters(docs.where("id < 0"), {"odd": is_odd}, F.lit("")).isEmpty()
    with pytest.raises(ValueError, match="1 to 5 filters"):
        audit_filters(docs, dict.fromkeys("abcdef", is_odd), F.lit(""))


def test_survival_bitmask_sets_bit_for_each_passing_filter_subset(spark):
    bitmask = survival_bitmask([F.expr(f"getbit(id, {bit}) = 1") for bit in range(5)])
    for failure_mask, actual in spark.range(32).select("id", bitmask).collect():
        assert [actual >> subset & 1 for subset in range(32)] == [
            not subset & failure_mask for subset in range(32)
        ]


def test_carry_save_popcounts_match_naive_bit_counts():
    sizes = np.array([1, 62, 63, 64, 5000, 700])
    bitmasks = np.random.default_rng(0).integers(-(2**31), 2**31, sizes.sum(), np.int32)
    bitmasks[-700:] = -1
    groups = np.split(bitmasks, sizes.cumsum()[:-1])
    expected = [
        [int((group >> bit & 1).sum()) for bit in range(32)] for group in groups
    ]
    assert positional_popcounts(bitmasks, sizes).tolist() == expected


def test_quality_flags_trigger_just_past_their_thresholds(spark):
    words = random_words(0, 100, vocabulary=10**12)
    cases = [
        ("\x0b".join(words), set()),
        (" ".join(words[:99]) + "\xa0more", {"too_short"}),
        (" ".join(words[:80] + words[:20]), set()),
        (" ".join(words[:79] + words[:21]), {"repetitive"}),
        ("Aéééééééé🙂", {"too_short"}),
        ("AÉÉÉÉÉÉÉ🙂", {"too_short", "shouting"}),
        ("a|b", {"too_short", "has_symbols"}),
        ("", {"too_short"}),
        (None, {"too_short", "is_copy"}),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [text for text, _ in cases]), "digest", "shouting"
    )
    flagged_df = with_quality_flags(docs)
    assert flagged_df.columns == ["doc_id", "digest", *QUALITY_FLAGS]
    actual = [
        {name for name in QUALITY_FLAGS if row[name]} for row in records(flagged_df)
    ]
    assert actual == [flags for _, flags in cases]
    assert with_quality_flags(docs.limit(0)).isEmpty()
