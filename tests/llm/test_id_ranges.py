from itertools import pairwise

import pytest

from tests.llm.corpus import make_documents_df, records
from wickline.llm import id_ranges
from wickline.llm.id_ranges import IdRanges, with_next_smaller

IDS = [None, None, *(n**3 - 500 for n in range(400) for _ in range(1 + n % 2))]


def test_ranges_are_independent_of_shuffle_bucket_count(spark, monkeypatch):
    docs = make_documents_df(spark, list(map(str, IDS)), IDS)
    results = []
    for max_buckets in (1000, 3):
        monkeypatch.setattr(id_ranges, "MAX_LOTS", max_buckets)
        ranges = IdRanges.of(docs, rows_per_range=32)
        assert 1 < len(ranges.bounds) <= max_buckets
        results.append([row["id_range"] for row in records(ranges.in_order(docs))])
    assert (
        results[0] == results[1]
        and results[0][-2:] == [0, 0]
        and 8 < max(results[0]) < 16
    )
    assert {current - previous for previous, current in pairwise(results[0][:-2])} == {
        0,
        1,
    }


@pytest.mark.parametrize(
    "ids", [IDS, [7], [None], []], ids=["many", "one", "no id", "none"]
)
def test_with_next_smaller_returns_previous_row_with_wraparound(spark, ids):
    texts = list(map(str, ids))
    result_df = with_next_smaller(
        make_documents_df(spark, texts, ids), ["text"], rows_per_range=16
    )
    expected = [(text, texts[i - 1]) for i, text in enumerate(texts)]
    assert sorted(result_df.select("text", "next_text").collect()) == sorted(expected)


def test_upstream_udf_runs_once_when_ids_are_provided(spark):
    docs = make_documents_df(spark, list(map(str, IDS)), IDS)
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    result_df = with_next_smaller(
        docs.mapInArrow(count_rows, docs.schema), ["text"], 16, ids=docs
    )
    expected_df = with_next_smaller(docs, ["text"], 16)
    assert records(result_df, "text", "next_text") == records(
        expected_df, "text", "next_text"
    )
    assert rows_processed.value == len(IDS)
