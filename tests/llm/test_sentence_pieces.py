import hashlib
import random
import struct
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    records,
    load_sample_table,
    with_conflicting_columns,
)
from wickline.llm.prefix_table import PrefixTable
from wickline.llm.queries import round_trip_sentencepiece
from wickline.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from wickline.llm.tables import PIECE_MODEL_FILE, tokenizer_file


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        tokenizer_file(PIECE_MODEL_FILE), add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(tokenizer_file(PIECE_MODEL_FILE))


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_bpe_merge(text: str, scores: dict[str, int]) -> list[str]:
    symbols = list(text)
    while candidates := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        i = min(candidates)[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), min_size=3
    ),
    st.lists(st.text("aabbc", max_size=30), min_size=5, max_size=5),
)
def test_prefix_table_matches_reference_bpe_for_any_vocabulary(scores, texts):
    table = PrefixTable(scores)
    assert [table.split(text) for text in texts] == [
        reference_bpe_merge(text, scores) for text in texts
    ]


def test_sample_documents_match_sentencepiece(spark, supplied_dir, library):
    actual_by_id = {
        row.pop("doc_id"): row
        for row in records(round_trip_sentencepiece(spark, supplied_dir))
    }
    for doc in load_sample_table("documents"):
        ids = library.encode(doc["text"])
        assert actual_by_id.pop(doc["doc_id"]) == {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(packed(ids)).hexdigest(),
            "decoded_sha256": hashlib.sha256(library.decode(ids).encode()).hexdigest(),
        }
    assert not actual_by_id


def test_edge_case_and_random_texts_match_sentencepiece(cramped_spark, library, model):
    rng = random.Random(1)
    fragments = [library.id_to_piece(i) for i in range(len(library))] + [
        " ",
        "  ",
        "\n",
        "🦀",
    ] * 2000
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=20)) for _ in range(2000)
    ]
    encoded_df = encode_pieces(
        make_documents_df(cramped_spark, texts).coalesce(2), model
    )
    expected = [library.encode(text or "") for text in texts]
    assert [row["token_ids"] for row in records(encoded_df)] == list(
        map(packed, expected)
    )
    decoded_rows = records(decode_pieces(encoded_df, model))
    assert [row["text"] for row in decoded_rows] == [
        library.decode(ids) for ids in expected
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library, model):
    rng = random.Random(2)
    byte_token_ids = [3 + byte for byte in " é▁🦀".encode()]
    id_pool = [0, 1, 2, *byte_token_ids, *library.piece_to_id(["▁", "▁▁", "▁a", "b"])]
    id_sequences = [rng.choices(id_pool, k=rng.randrange(1, 7)) for _ in range(3000)]
    rows = [
        *enumerate(map(packed, id_sequences)),
        (len(id_sequences), b""),
        (len(id_sequences), None),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id int, token_ids binary").coalesce(1)
    actual = [row["text"] for row in records(decode_pieces(encoded_df, model))]
    assert actual == [
        *(library.decode(token_ids) for token_ids in id_sequences),
        "",
        "",
    ]


def test_columns_pass_through_without_a_shuffle(spark, library, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ["hello"]), "token_ids", "other"
    )
    encoded_df = encode_pieces(docs_df, model, add_ends=False)
    assert encoded_df.first() == (0, ["clash"], packed(library.encode("hello")[1:-1]))
    assert "Exchange" not in get_executed_plan(decode_pieces(encoded_df, model))
    assert decode_pieces(encode_pieces(docs_df.limit(0), model), model).isEmpty()
