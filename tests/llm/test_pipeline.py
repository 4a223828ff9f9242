from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from corpus_pipeline import COLUMNS, STAGES, run
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    records,
    load_sample_table,
    with_conflicting_columns,
)
from wickline.llm.tables import read_text_table


def stored(output_dir, stage: str) -> dict[int, dict]:
    table = pq.read_table(output_dir / stage)
    assert table.column_names == COLUMNS
    return {row["doc_id"]: row for row in table.to_pylist()}


def test_each_stage_transforms_upstream_output(spark, tmp_path):
    docs = load_sample_table("documents")
    source_doc = max(
        (doc for doc in docs if doc["lang"] == "de"), key=lambda doc: len(doc["text"])
    )
    # Reverse one document's words so the synthetic texts don't duplicate any existing passage.
    words = list(dict.fromkeys(source_doc["text"].split()))[::-1]
    synthetic_texts = {
        5000: " ".join(words[:300]),
        5001: " ".join(words[:300]),
        5002: " ".join(words[:295]),
        5003: " ".join(words[300:500] + words[100:160] + words[500:600]),
        5004: "12345",
        5005: None,
    }
    rows = docs + [
        {"doc_id": doc_id, "text": text} for doc_id, text in synthetic_texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pieces = records(run(spark, str(tmp_path), str(tmp_path)))

    lang_filtered, doc_deduped, passage_deduped = (
        stored(tmp_path, name) for name, _ in STAGES[:-1]
    )
    assert lang_filtered.keys() & synthetic_texts.keys() == {5000, 5001, 5002, 5003}
    assert len(lang_filtered) > 0.99 * len(docs) and lang_filtered[5000]["lang"] == "de"
    assert doc_deduped.keys() & synthetic_texts.keys() == {5000, 5003}
    assert len({row["text"] for row in doc_deduped.values()}) == len(doc_deduped)
    assert (
        passage_deduped.keys()
        == doc_deduped.keys()
        == {piece["doc_id"] for piece in pieces}
    )
    assert passage_deduped[5000] == doc_deduped[5000]
    expected_text = " ".join(words[300:600])
    assert (passage_deduped[5003]["text"], passage_deduped[5003]["n_chars"]) == (
        expected_text,
        len(expected_text),
    )


def test_each_stage_handles_edge_cases_and_conflicting_columns(spark, supplied_dir):
    schema = read_text_table(spark, supplied_dir, "documents").schema
    labels = ("en", "fr", None)
    rows = [
        (n or None, text, labels[n % 3], None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows * 2, schema), "score", "n_removed", "start"
    )
    results = [
        stage(spark, docs_df.coalesce(2), supplied_dir).toArrow() for _, stage in STAGES
    ]
    assert [result.column_names for result in results[:-1]] == [COLUMNS] * 3
    lang_filtered, doc_deduped, passage_deduped, pieces = (
        result.to_pylist() for result in results
    )

    ids_with_letters = {
        n for n, text in enumerate(EDGE_CASE_TEXTS) if any(map(str.isalpha, text or ""))
    }
    counts_by_id = Counter(row["doc_id"] for row in lang_filtered)
    assert {9, 10, 13} <= counts_by_id.keys() <= ids_with_letters and set(
        counts_by_id.values()
    ) == {2}
    assert {row["lang"] for row in lang_filtered} == {"en", "fr"}
    blank_ids = [1, 2, 12]
    ids_with_words = {6, *ids_with_letters} - {4}
    assert Counter(row["doc_id"] for row in doc_deduped) == Counter(
        [None, None, *blank_ids, *ids_with_words]
    )
    expected = [(*row[:2], None) for row in rows[:-1]] + [
        (13, "long words again. ", 18)
    ]
    assert Counter(
        (r["doc_id"], r["text"], r["n_chars"]) for r in passage_deduped
    ) == Counter(expected * 2)
    for doc_id, text, *_ in rows:
        doc_pieces = [piece for piece in pieces if piece["doc_id"] == doc_id]
        assert (
            sum(piece["length"] for piece in doc_pieces)
            == 2 * doc_pieces[0]["doc_tokens"]
        )
        assert (doc_pieces[0]["doc_tokens"] == 1) == (not text)


def test_empty_input_returns_no_pieces(spark, supplied_dir, tmp_path):
    empty_df = read_text_table(spark, supplied_dir, "documents").limit(0)
    empty_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).isEmpty()
