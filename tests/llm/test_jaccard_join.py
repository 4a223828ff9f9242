import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    records,
    load_sample_table,
    with_conflicting_columns,
)
from wickline.llm import jaccard_join
from wickline.llm.components import connected_components
from wickline.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_classes,
    near_duplicate_groups,
)
from wickline.llm.minhash import Banding, with_signature
from wickline.llm.queries import cluster_duplicate_documents
from wickline.operators import lookups


def reference_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_clusters(texts: dict[int, str | None]) -> list[tuple]:
    """Cluster texts by exact Jaccard similarity, comparing every pair that shares an n-gram."""
    inverted_index, sizes = defaultdict(list), {}
    for doc_id, text in texts.items():
        words = (text or "").encode().split()
        ngrams = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        sizes[doc_id] = len(ngrams)
        for ngram in ngrams:
            inverted_index[ngram].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 5 * n >= 4 * (sizes[a] + sizes[b] - n)
    ]
    roots = reference_components(edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, roots.get(doc_id, doc_id), degrees[doc_id]) for doc_id in sorted(texts)
    ]


def make_clustered_texts() -> list[str | None]:
    """Build a large near-duplicate cluster, a chain, near-threshold pairs and exact duplicates."""
    rng = random.Random(6)
    base_words = random_words(0, 100)
    chain_words = random_words(1, 400)
    threshold_words = random_words(2, 104)
    texts = [
        [w if rng.random() > 0.012 else f"x{n}" for w in base_words] for n in range(150)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    texts += [threshold_words, threshold_words[:84], threshold_words[21:]] + [
        random_words(3, 30)
    ] * 40
    corpus = [
        rng.choice([" ", "\n"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS * 2
    corpus.append(EDGE_CASE_TEXTS[-1] + "long")
    rng.shuffle(corpus)
    return corpus


def make_near_duplicates(words: list[str], count: int) -> list[str]:
    """Build distinct texts that differ only in their last word."""
    return [" ".join([*words, f"x{i}"]) for i in range(count)]


def test_sample_documents_match_reference_clusters(spark, supplied_dir):
    expected = reference_clusters(
        {doc["doc_id"]: doc["text"] for doc in load_sample_table("documents")}
    )
    assert (
        sorted(map(tuple, cluster_duplicate_documents(spark, supplied_dir).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(min_cell_texts=2, max_cell_bytes=3000)]
)
def test_clusters_and_degrees_match_reference(cramped_spark, similarity):
    texts = make_clustered_texts()
    result_df = near_duplicate_classes(
        make_documents_df(cramped_spark, texts), similarity
    )
    assert sorted(map(tuple, result_df.collect())) == reference_clusters(
        dict(enumerate(texts))
    )


def test_groups_match_reference_when_one_edge_bridges_two_clusters(cramped_spark):
    words = random_words(4, 160)
    clusters = [
        make_near_duplicates(words[start : start + 100], 90) for start in (0, 24, 38)
    ]
    bridge = [" ".join(words[start : start + 100]) for start in (8, 16)]
    texts = [*clusters[0], *clusters[1], *clusters[2], *bridge, *make_clustered_texts()]
    expected = [row[:2] for row in reference_clusters(dict(enumerate(texts)))]
    assert [expected[first_id][1] for first_id in (0, 90, 180)] == [0, 0, 180]
    result_df = near_duplicate_groups(
        make_documents_df(cramped_spark, texts), Similarity(min_cell_texts=8)
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_clusters_near_duplicates_without_pairwise_cell_comparisons(spark, monkeypatch):
    compared_counts = []
    original_findings = jaccard_join._findings

    def spy_findings(members_df, *args):
        compared_counts.append(members_df.count())
        return original_findings(members_df, *args)

    monkeypatch.setattr(jaccard_join, "_findings", spy_findings)
    texts = make_near_duplicates(random_words(5, 40), 6000)
    result_df = near_duplicate_groups(
        make_documents_df(spark, texts), Similarity(max_cell_texts=200)
    )
    assert [tuple(row) for row in result_df.groupBy("class_id").count().collect()] == [
        (0, len(texts))
    ]
    assert sum(compared_counts) < 1.5 * len(texts)


def make_template_pages(count: int, own_words: int) -> list[str]:
    """Build pages that share a 120-word template, plus a near duplicate of every tenth page."""
    template = random_words(-1, 120)
    pages = [template + random_words(10 + i, own_words) for i in range(count)]
    return [" ".join(words) for words in pages + [page[:-2] for page in pages[::10]]]


@pytest.mark.parametrize(("count", "own_words"), [(2000, 40), (8000, 20)])
def test_shared_template_does_not_inflate_candidate_pairs(
    spark, monkeypatch, count, own_words
):
    pair_counts = []
    original_findings = jaccard_join._findings

    def spy_findings(members_df, *args):
        tile_sizes_df = members_df.groupBy("low_cell", "high_cell").count()
        pair_counts.append(
            tile_sizes_df.selectExpr("sum(count * (count - 1) / 2)").first()[0]
        )
        return original_findings(members_df, *args)

    monkeypatch.setattr(jaccard_join, "_findings", spy_findings)
    result_df = near_duplicate_classes(
        make_documents_df(spark, make_template_pages(count, own_words))
    )
    expected_duplicates = [(count + i, 10 * i, 1) for i in range(count // 10)]
    assert (
        sorted(result_df.where("doc_id != class_id").collect()) == expected_duplicates
    )
    # Buckets that fit in one cell are compared without pruning, adding about one cell's worth of pairs.
    assert sum(pair_counts) < count + Similarity.min_cell_texts**2 / 2


def test_template_pages_above_and_below_threshold_match_reference(spark):
    template = random_words(-1, 124)
    texts = [" ".join(template + random_words(10 + n, 12 + n % 23)) for n in range(230)]
    result_df = near_duplicate_classes(
        make_documents_df(spark, texts), Similarity(min_cell_texts=8)
    )
    assert sorted(map(tuple, result_df.collect())) == reference_clusters(
        dict(enumerate(texts))
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_drop_near_duplicates_keeps_one_row_per_cluster(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    words = random_words(0, 100)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-1])
    docs = make_documents_df(
        spark, [near_duplicate, text, text, text, None, None], [9, 4, 4, None, 5, 6]
    )
    docs = with_conflicting_columns(
        docs, "content", "bands", "node", "class_id", "row", "copy"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row["doc_id"] for row in records(deduped_df)] == [4, 5, 6, None]


@pytest.mark.parametrize("classify", [near_duplicate_classes, near_duplicate_groups])
def test_empty_input_returns_no_rows(spark, classify):
    assert classify(make_documents_df(spark, ["a"]).limit(0)).isEmpty()


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert Similarity().banding() == Banding(bands=24, rows=5)
    assert Banding(23, 5).recall(0.8) < 0.9999 <= Banding(24, 5).recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        Similarity(threshold=0.1, max_hashes=8)


def test_band_collision_rate_matches_theoretical_probability(spark):
    pairs = [
        (words, words[:84]) for words in (random_words(n, 104) for n in range(400))
    ]
    docs = make_documents_df(
        spark, [" ".join(words) for pair in pairs for words in pair]
    )
    bands = [
        set(row["bands"]) for row in records(with_signature(docs, 5, Banding(24, 5)))
    ]
    collision_counts = [
        len(left & right) for left, right in zip(bands[::2], bands[1::2], strict=True)
    ]
    assert min(collision_counts) > 0
    assert sum(collision_counts) / (24 * len(pairs)) == pytest.approx(0.8**5, abs=0.02)


def test_connected_components_of_path_and_star_graphs(spark):
    rng = random.Random(7)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:], strict=False), *((n, n + 1) for n in range(200, 230))]
    edges += [(999, n) for n in range(300, 340)] + [(5000, 5000), (201, 200)]
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root)
        for node, root in reference_components(edges).items()
        if node != root
    )
