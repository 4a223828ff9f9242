import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    get_executed_plan,
    records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql
from wickline.llm import repeated_passages
from wickline.llm.queries import PASSAGE_DEDUP_SQL, summarise_passage_dedup
from wickline.llm.repeated_passages import PassageDedupConfig, remove_repeated_passages


def reference_dedup(
    texts: list[str | None], window_size: int
) -> list[tuple[int, list[bytes]]]:
    seen, results = set(), []
    for text in texts:
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(ngram)
        results.append(
            (
                len(removed_indices),
                [word for i, word in enumerate(words) if i not in removed_indices],
            )
        )
    return results


def make_overlapping_texts(count: int) -> list[str]:
    """Generate texts by concatenating random slices of shared, periodic and per-text word lists."""
    rng = random.Random(3)
    sources = [
        random_words(0, 600),
        ["tick", "tock", "tack"] * 50,
        random_words(1, 400, 2),
    ]
    texts = []
    for i in range(count):
        words = []
        for _ in range(rng.randrange(5)):
            source = rng.choice([*sources, random_words(10 + i, 100)])
            start = rng.randrange(len(source))
            words += source[start : start + rng.randrange(60)]
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    return texts


def test_sample_documents_match_reference_sql(spark, supplied_dir):
    assert_same_rows(
        summarise_passage_dedup(spark, supplied_dir),
        run_sql(PASSAGE_DEDUP_SQL, supplied_dir),
    )


def test_edge_case_documents_match_reference_sql(spark, tmp_path):
    make_documents_df(spark, EDGE_CASE_TEXTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        summarise_passage_dedup(spark, str(tmp_path)),
        run_sql(PASSAGE_DEDUP_SQL, tmp_path),
    )


@pytest.mark.parametrize(
    "repeats",
    [
        PassageDedupConfig(),
        PassageDedupConfig(crowded_uses=6, shard_bytes=3000),
        PassageDedupConfig(window=6, anchor_words=1, crowded_uses=40),
        PassageDedupConfig(window=2, anchor_words=2),
        PassageDedupConfig(crowded_uses=6, shard_bytes=3000, probe_stride=1),
        PassageDedupConfig(
            window=6, anchor_words=2, crowded_uses=12, shard_bytes=3000, probe_stride=4
        ),
    ],
)
def test_passage_dedup_matches_reference(cramped_spark, repeats):
    texts = make_overlapping_texts(300) + EDGE_CASE_TEXTS[:-1]
    docs_df = make_documents_df(
        cramped_spark, texts[::-1], [5 * n - 99 for n in reversed(range(len(texts)))]
    )
    rows = records(remove_repeated_passages(docs_df, repeats))
    actual = [(row["n_removed"], (row["text"] or "").encode().split()) for row in rows]
    assert actual == reference_dedup(texts, repeats.window)


def test_removes_boilerplate_beyond_probe_capacity(cramped_spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_COMMON_ANCHORS", 5)
    monkeypatch.setattr(repeated_passages, "_COMMON_WINDOWS", 3)
    texts = make_overlapping_texts(200)
    config = PassageDedupConfig(crowded_uses=6, shard_bytes=3000, probe_stride=2)
    rows = records(
        remove_repeated_passages(make_documents_df(cramped_spark, texts), config)
    )
    actual = [(row["n_removed"], row["text"].encode().split()) for row in rows]
    assert actual == reference_dedup(texts, config.window)


def test_passage_in_every_shard_does_not_cause_skew(spark):
    config = PassageDedupConfig(crowded_uses=16, shard_bytes=1000, probe_stride=4)
    footer = random_words(0, 40)
    docs_df = make_documents_df(
        spark, [" ".join(random_words(seed, 30) + footer) for seed in range(1, 501)]
    )
    sharded_df = repeated_passages._assign_shards(
        docs_df, [F.col("doc_id")], config.shard_bytes
    )
    boilerplate = repeated_passages._Boilerplate.of(sharded_df, config)
    segments = repeated_passages._build_candidate_segments(
        sharded_df, boilerplate, config
    ).collect()
    assert len({row.shard for row in segments}) > 200
    assert max(Counter(row.route for row in segments).values()) <= 20


def test_keeps_first_occurrence_and_preserves_whitespace(spark):
    passage = " ".join(random_words(0, 20))
    short_passage = " ".join(random_words(0, 19))
    texts = [
        f" first\n{passage}\n",
        f"one\t two\n{passage}\n\nthree  four ",
        f"{short_passage} five",
        None,
    ]
    actual = records(remove_repeated_passages(make_documents_df(spark, texts)))
    assert [row["text"] for row in actual] == [
        texts[0],
        "one\t two\nthree  four ",
        *texts[2:],
    ]
    assert actual[1]["removed_spans"] == [{"start": 2, "stop": 22}]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = make_documents_df(
        spark, [" ".join(random_words(0, 25))] * 4, [1, 1, 2, None]
    )
    conflicting_columns = ("shard", "others", "n_words", "route", "words", "a.b")
    actual = records(
        remove_repeated_passages(
            with_conflicting_columns(docs_df, *conflicting_columns)
        )
    )
    assert [(row["doc_id"], row["n_removed"]) for row in actual] == [
        (1, 0),
        (1, 0),
        (2, 25),
        (None, 25),
    ]
    assert (actual[0]["n_words"], actual[0]["shard"], actual[0]["a.b"]) == (
        25,
        ["clash"],
        ["clash"],
    )
    assert remove_repeated_passages(docs_df.limit(0)).isEmpty()


def test_texts_are_shuffled_once(spark, supplied_dir):
    result_df = summarise_passage_dedup(spark, supplied_dir)
    result_df.collect()
    final_plan = get_executed_plan(result_df).partition("Initial Plan")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)
