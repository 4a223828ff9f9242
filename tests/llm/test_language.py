import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    records,
    load_sample_table,
    with_conflicting_columns,
)
from wickline.llm import language
from wickline.llm.language import (
    LanguageTraining,
    fit_language_model,
    filter_by_language_score,
    with_language,
)
from wickline.llm.queries import predict_document_languages

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Synthetic languages: a family of three, a family of two, and one unrelated language.
SYLLABLES = {
    "da": "ska hun det vej kø",
    "no": "ska hun det vei kjø",
    "sv": "ska hon det väg kö",
    "es": "la que os ción ña",
    "pt": "la que os ção nha",
    "zz": "ки то му ра",
}


def make_labelled_rows(seed: int, rows_per_language: int) -> list[tuple]:
    rng = random.Random(seed)

    def make_text(syllables: str) -> str:
        return " ".join("".join(rng.choices(syllables.split(), k=2)) for _ in range(15))

    labels = list(SYLLABLES) * rows_per_language
    return [
        (doc_id, make_text(SYLLABLES[lang]), lang) for doc_id, lang in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(-1, None, "da"), (-2, "123", "xx"), (-3, "text", None)]
    return fit_language_model(
        spark.createDataFrame(make_labelled_rows(0, 60) + invalid_rows, LABELLED_SCHEMA)
    )


def test_predicts_held_out_documents_accurately(spark, supplied_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in load_sample_table("documents")}
    predictions = records(predict_document_languages(spark, supplied_dir))
    assert [row["doc_id"] for row in predictions] == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs_df = spark.createDataFrame(make_labelled_rows(0, 10), LABELLED_SCHEMA)
    label_expr = "if(crc32(string(doc_id)) % 4 = 2, 'secret', lang) AS lang"
    docs_df.selectExpr("doc_id", "text", label_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = predict_document_languages(spark, str(tmp_path)).collect()
    assert {row.lang_pred for row in predictions} == set(SYLLABLES)


def test_distinguishes_languages_within_a_family(spark, model):
    assert model.families == [["da", "no", "sv"], ["es", "pt"], ["zz"]]
    assert [len(svms) for svms in model.machines] == [3, 3, 1, 0]
    predictions = records(
        with_language(
            spark.createDataFrame(make_labelled_rows(1, 50), LABELLED_SCHEMA), model
        )
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in predictions]) > 0.98


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "score", "lang_pred", "features"
    )
    for text, row in zip(
        EDGE_CASE_TEXTS, records(with_language(docs_df, model)), strict=True
    ):
        if any(character.isalpha() for character in text or ""):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert with_language(docs_df.limit(0), model).isEmpty()


def test_training_sample_is_independent_of_partitioning_and_duplicates(spark):
    rows = make_labelled_rows(0, 200)
    config = LanguageTraining(texts_per_side=12)
    baseline_model = fit_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA).coalesce(1), config
    )
    reordered_model = fit_language_model(
        spark.createDataFrame(rows[::-1] + rows[:3] * 300, LABELLED_SCHEMA), config
    )
    larger_sample_model = fit_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA)
    )
    assert all(map(np.array_equal, baseline_model.machines, reordered_model.machines))
    assert not np.array_equal(
        baseline_model.machines[0], larger_sample_model.machines[0]
    )


def test_exceeding_max_languages_raises(spark):
    docs_df = spark.createDataFrame(make_labelled_rows(0, 1), LABELLED_SCHEMA)
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(docs_df, LanguageTraining(max_languages=5))


def test_filter_keeps_and_labels_recognised_texts(spark, model):
    rows = make_labelled_rows(2, 1)
    unlabelled = [(doc_id, text, None) for doc_id, text, _ in rows]
    unrecognised = [
        (10, None, "da"),
        (11, "42", "da"),
        (12, "ऐसा कोई पाठ नहीं सीखा गया", "da"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(unlabelled + unrecognised, LABELLED_SCHEMA),
        "score",
        "others",
    )
    filtered_df = filter_by_language_score(docs_df, model, min_score=0.8)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row[:3] for row in filtered_df.collect()) == rows


@pytest.mark.parametrize(
    "labels", [["da"], ["da", "no"], ["da", "es"], ["da", "sv", "es", "pt"]]
)
def test_filter_drops_unseen_scripts_regardless_of_language_count(spark, labels):
    rows = [row for row in make_labelled_rows(0, 30) if row[2] in labels]
    unseen_script_texts = [
        "这是一段没有学过的文字 ok",
        "Этот текст никто не учил, ska",
        "ऐसा कोई पाठ नहीं",
    ]
    mixed_script_row = (-1, f"{rows[0][1]} 你好", None)
    unseen_script_rows = [(-2, text, None) for text in unseen_script_texts]
    docs_df = spark.createDataFrame(
        [mixed_script_row, *rows, *unseen_script_rows], LABELLED_SCHEMA
    )
    filtered_df = filter_by_language_score(docs_df, fit_language_model(docs_df))
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        -1,
        *(row[0] for row in rows),
    ]


def reference_features(text: str | None) -> np.ndarray:
    letters = re.sub(rb"[^a-z\x80-\xff]+", b" ", (text or "").lower().encode()).lstrip(
        b" "
    )
    padded = b"   " + letters + b"   "
    counts = np.zeros(4096)
    for salt, ngram_size in enumerate((2, 3, 4), start=1):
        for start in range(len(padded) - 3):
            ngram_hash = (
                int.from_bytes(bytes([salt]) + padded[start : start + ngram_size])
                * 0x9E3779B1
                % 2**32
            )
            counts[(ngram_hash ^ ngram_hash >> 15) * 0x85EBCA6B % 2**32 >> 20] += 1
    return np.append(np.sqrt(counts / counts.sum()), 1)


def test_features_match_reference_ngram_counts():
    expected = np.array([reference_features(text) for text in EDGE_CASE_TEXTS])
    assert np.allclose(
        language._extract_features(pa.array(EDGE_CASE_TEXTS)), expected, atol=1e-6
    )


def test_svm_solver_matches_gradient_descent_optimum():
    rng = np.random.default_rng(0)
    features_fp16 = rng.normal(size=(60, 5)).astype(np.float16)
    features = features_fp16.astype(float)
    signs = np.where(features[:, 0] + rng.normal(size=60) > 0, 1, -1)
    weights = np.zeros(5)
    for _ in range(5000):
        hinge_loss = np.maximum(1 - signs * (features @ weights), 0)
        weights -= 0.002 * (weights - 2 * (signs * hinge_loss) @ features)
    columns = {"rank": range(60), "lang": ["x"] * 60, "sign": signs}
    training_table = pa.table(
        {**columns, "features": [row.tobytes() for row in features_fp16]}
    )
    actual = language._fit_svm(training_table, LanguageTraining(cost=1, epochs=400))
    assert actual == pytest.approx(weights, abs=1e-4)


def test_one_vs_one_ranks_by_wins_then_min_margin_then_class_order():
    pairs = list(combinations(range(4), 2))
    margins = np.random.default_rng(0).integers(-2, 3, (2000, len(pairs))).astype(float)
    predictions, _ = language._predict_one_vs_one(margins, np.eye(len(pairs)), 4)
    for row, prediction in zip(margins, predictions, strict=True):
        class_margins = [[], [], [], []]
        for (first, second), margin in zip(pairs, row, strict=True):
            class_margins[first].append(margin)
            class_margins[second].append(-margin)
        assert prediction == max(
            range(4),
            key=lambda i: (sum(x > 0 for x in class_margins[i]), min(class_margins[i])),
        )


def test_model_without_labels_predicts_und_and_keeps_texts_with_letters(spark):
    docs_df = spark.createDataFrame(
        [(1, "words", None), (2, "?", None)], LABELLED_SCHEMA
    )
    empty_model = fit_language_model(docs_df)
    assert {row[-2:] for row in with_language(docs_df, empty_model).collect()} == {
        ("und", 0)
    }
    assert filter_by_language_score(docs_df, empty_model).collect() == [
        (1, "words", None)
    ]
