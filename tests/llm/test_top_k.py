import math
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import get_executed_plan, with_conflicting_columns
from tests.support import assert_same_rows, run_sql
from wickline.llm.queries import NEAREST_VECTORS_SQL, find_nearest_vectors
from wickline.llm.top_k import TilingConfig, quantise_vector, find_top_k_matches

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"
TINY_TILES = TilingConfig(block_queries=7, shard_vectors=3, fan_in=3)


def reference_top_k(
    vectors: dict[int, list[int]], k: int, skip_own_id: bool = True
) -> list[tuple]:
    rows = []
    for query_id, query in sorted(vectors.items()):
        dot_products = (
            (sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id or not skip_own_id
        )
        top_matches = sorted((-score, i) for score, i in dot_products)[:k]
        rows += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_matches, start=1)
        ]
    return rows


def test_sample_embeddings_match_reference_sql(spark, supplied_dir):
    expected = run_sql(NEAREST_VECTORS_SQL, supplied_dir)
    assert expected.num_rows
    assert_same_rows(find_nearest_vectors(spark, supplied_dir), expected)


@pytest.mark.parametrize("tiling", [TilingConfig(), TINY_TILES])
@pytest.mark.parametrize("skip_own_id", [True, False])
def test_ties_duplicates_and_nulls_match_reference(spark, tiling, skip_own_id):
    rng = random.Random(4)
    vectors = {
        3 * n - 20: rng.choices([-1, 0, 2], k=rng.randrange(4)) for n in range(40)
    }
    rows = [
        *vectors.items(),
        *vectors.items(),
        (500, None),
        (501, [9, None]),
        (None, [9, 9]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "shard", "block", "score"
    )
    result_df = find_top_k_matches(vectors_df, vectors_df, 5, skip_own_id, tiling)
    assert sorted(map(tuple, result_df.collect())) == reference_top_k(
        vectors, 5, skip_own_id
    )
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


@pytest.mark.parametrize("size", [2**30, 3 * 10**9])
def test_large_scores_are_not_rounded(spark, size):
    vectors = {1: [size, 1], 2: [size, 2], 3: [size, 3], 4: [-size, 0]}
    vectors_df = spark.createDataFrame(vectors.items(), VECTORS_SCHEMA)
    assert sorted(
        map(tuple, find_top_k_matches(vectors_df, vectors_df, 5).collect())
    ) == reference_top_k(vectors, 5)


def test_int64_score_overflow_raises(spark):
    vectors_df = spark.createDataFrame(
        [(1, [2**62, 1]), (2, [2**62, 2])], VECTORS_SCHEMA
    )
    with pytest.raises(PythonException, match="does not fit in 64 bits"):
        find_top_k_matches(vectors_df, vectors_df, 5).collect()


def test_empty_input_or_single_vector_returns_no_matches(spark):
    df = spark.createDataFrame([(1, [1])], VECTORS_SCHEMA)
    for queries_df, candidates_df in (
        (df, df),
        (df, df.where("vec_id = 0")),
        (df.limit(0), df),
    ):
        assert find_top_k_matches(queries_df, candidates_df, 5).collect() == []


def test_only_finite_vectors_are_quantised(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "v array<float>"
    )
    actual = [
        row[0] for row in vectors_df.select(quantise_vector(F.col("v"), 256)).collect()
    ]
    assert actual == [[128, -1], [], None, None, None, None]
