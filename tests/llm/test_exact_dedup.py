import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql
from wickline.llm import exact_dedup, skew
from wickline.llm.cuckoo import CuckooFilter
from wickline.llm.exact_dedup import DigestIndex, exact_duplicates
from wickline.llm.queries import EXACT_DUPLICATES_SQL, find_exact_duplicates

Rows = list[tuple[int | None, str | None]]


def reference_groups(rows: Rows) -> dict[str, tuple[int | None, int]]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return {
        text: (max({*ids} - {None}, default=None), len(ids))
        for text, ids in ids_by_text.items()
    }


def reference_dedup_results(rows: Rows, live_rows: Rows) -> Counter:
    groups = reference_groups(live_rows)
    results = Counter()
    for doc_id, text in rows:
        keep_id, size = groups[text or ""]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        results[doc_id, keep_id, size, doc_id == keep_id, digest] += 1
    return results


def table(spark, rows: Rows):
    return make_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )


def count_rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture(params=["full digests", "colliding digests"])
def digests(request, monkeypatch):
    if request.param == "colliding digests":
        monkeypatch.setattr(
            exact_dedup, "_digest", lambda text: F.xxhash64(F.xxhash64(text) % 150)
        )


def test_sample_documents_match_reference_sql(spark, supplied_dir):
    expected = run_sql(EXACT_DUPLICATES_SQL, supplied_dir)
    assert False in expected["kept"].to_pylist()
    assert_same_rows(find_exact_duplicates(spark, supplied_dir), expected)


def test_edge_case_rows_match_reference_dedup(cramped_spark, digests, monkeypatch):
    monkeypatch.setattr(skew, "HEAVY_GROUPS", 3)
    rng = random.Random(2)
    texts = (
        [f"text {rng.randrange(900)}" for _ in range(1500)]
        + ["hot"] * 800
        + EDGE_CASE_TEXTS * 2
    )
    rng.shuffle(texts)
    rows = [(i - 99, text) for i, text in enumerate(texts)]
    rows += [
        *rows[-20:],
        (None, "hot"),
        (None, "no id"),
        (None, "no id"),
        (None, "A"),
        (5, "a "),
    ]
    docs = with_conflicting_columns(
        table(cramped_spark, rows), "keep_id", "digest", "shard", "kind"
    )
    result_df = exact_duplicates(docs.coalesce(3), shard_bytes=500_000)
    assert count_rows(result_df) == reference_dedup_results(rows, rows)


def test_hot_key_is_preaggregated_to_one_row_per_partition(cramped_spark):
    docs = cramped_spark.range(0, 3000, numPartitions=2).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    preaggregated_df = exact_dedup._preaggregate_duplicates(
        docs, shards=1, kind=0
    ).where("string(text) = 'hot'")
    assert sorted(preaggregated_df.select("keep_id", "group_size").collect()) == [
        (1497, 500),
        (2997, 500),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = make_documents_df(spark, ["a"]).limit(0)
    index = DigestIndex(spark, str(tmp_path))
    assert exact_duplicates(empty_df).isEmpty()
    assert index.insert(empty_df).isEmpty() and index.live().isEmpty()


def test_persisted_index_handles_inserts_deletes_and_filter_overflow(
    spark, tmp_path, digests
):
    def get_filter_size_bytes(version: int) -> int:
        filters_df = spark.read.parquet(f"{tmp_path}/filters/version={version}")
        return filters_df.selectExpr("sum(length(slots))").first()[0]

    live_rows = [(i, f"text {i % 40}") for i in range(60)] + [(60, None)]
    DigestIndex(spark, str(tmp_path), shards=2).insert(table(spark, live_rows))
    index = DigestIndex(spark, str(tmp_path))
    deleted_rows = [(0, f"text {i}") for i in range(30, 300)] + [(0, "")]
    index.delete(table(spark, deleted_rows))
    live_rows = [row for row in live_rows if (0, row[1] or "") not in deleted_rows]
    for start in (1000, 5000):
        batch = [(start + i, f"text {i % 700}") for i in range(20, 720)]
        live_rows += batch
        assert count_rows(index.insert(table(spark, batch))) == reference_dedup_results(
            batch, live_rows
        )
    assert {row.text: row[1:] for row in index.live().collect()} == reference_groups(
        live_rows
    )
    assert (
        get_filter_size_bytes(0)
        == get_filter_size_bytes(1)
        < get_filter_size_bytes(2)
        == get_filter_size_bytes(3)
    )


def test_failed_insert_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    index = DigestIndex(spark, str(tmp_path), shards=1)
    index.insert(table(spark, [(1, "a")]))
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(exact_dedup, "_rebuilt")
        index.insert(table(spark, [(2, "a"), (3, "lost")]))
    assert index.live().collect() == [("a", 1, 1)]


def test_inserts_new_texts_without_reading_stored_content(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), shards=1)
    index.insert(table(spark, [(1, "a")]))
    for path in tmp_path.glob("content/*/*.parquet"):
        path.write_text("deliberately corrupted")
    assert count_rows(
        index.insert(table(spark, [(2, "b")]))
    ) == reference_dedup_results([(2, "b")], [(2, "b")])


def test_cuckoo_filter_load_factor_deletion_and_false_positive_rate():
    rng = random.Random(3)
    digests = [rng.getrandbits(64) - 2**63 for _ in range(120_000)]
    cuckoo_filter, load_factors = CuckooFilter(), []
    for count, digest in enumerate(digests[:15_000], start=1):
        if not cuckoo_filter.insert(digest):
            load_factors.append(2 * count / len(bytes(cuckoo_filter)))
            cuckoo_filter = cuckoo_filter.resized(digests[:count])
    assert len(load_factors) == 8 and min(load_factors) > 0.9
    cuckoo_filter = CuckooFilter(bytes(cuckoo_filter))
    assert sum(digest in cuckoo_filter for digest in digests[15_000:]) < 30
    for digest in digests[:7000]:
        cuckoo_filter.delete(digest)
    assert all(digest in cuckoo_filter for digest in digests[7000:15_000])
    assert sum(digest in cuckoo_filter for digest in digests[:7000]) < 5
