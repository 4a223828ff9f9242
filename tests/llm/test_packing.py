import math
import random
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    records,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from wickline.llm.arrays import flatten_bytes
from wickline.llm.byte_tokens import ByteTokenizer, load_byte_tokenizer
from wickline.llm.packing import (
    Packing,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from wickline.llm.queries import pack_document_pieces
from wickline.llm.tables import BYTE_TOKENIZER_FILE, tokenizer_file
from wickline.llm.token_memo import ID_TYPE, TokenCache


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file(BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_and_count_lengths(
    pieces: list[dict], docs: list[tuple[int, list[int]]]
) -> Counter:
    """Assert that the pieces cover the documents in order and return each sequence's token count."""
    lengths, piece_iter = Counter(), iter(pieces)
    for doc_id, token_ids in docs:
        start = 0
        while start < len(token_ids):
            piece = next(piece_iter)
            metadata = (
                piece["doc_id"],
                piece["start"],
                piece["doc_tokens"],
                piece["offset"],
            )
            assert metadata == (
                doc_id,
                start,
                len(token_ids),
                lengths[piece["sequence_id"]],
            )
            piece_tokens = np.array(token_ids[start : start + piece["length"]], ID_TYPE)
            assert (
                len(piece_tokens) == piece["length"] > 0
                and zlib.crc32(piece_tokens) == piece["ids_crc32"]
            )
            lengths[piece["sequence_id"]] += len(piece_tokens)
            start += len(piece_tokens)
    assert next(piece_iter, None) is None
    return lengths


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=40)
)
def test_find_optimal_splits_minimises_cost(segments):
    positions = [0, *accumulate(length for length, _ in segments)]
    penalties = dict(zip(positions, [0, *(cost for _, cost in segments)], strict=True))

    def compute_cost(start: int, stop: int) -> float:
        return 10 - (stop - start) + penalties[stop] if stop - start <= 10 else math.inf

    min_costs = {0: 0}
    for stop in positions[1:]:
        min_costs[stop] = min(
            prefix_cost + compute_cost(start, stop)
            for start, prefix_cost in min_costs.items()
        )
    splits = find_optimal_splits(positions, list(penalties.values()), 10)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert (
        sum(compute_cost(*pair) for pair in pairwise(splits))
        == min_costs[positions[-1]]
    )


def test_per_word_tokenisation_matches_full_text_tokenisation(path, ids_of):
    rng = random.Random(5)
    fragments = [
        *"abt1.|#!'  \n\n\t\r\x0b\x1c\x85\xa0 　éà×ß你🙂",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=12)) for _ in range(20_000)
    ]
    token_ids, offsets = ByteTokenizer(load_byte_tokenizer(path)).encode(
        pa.array(texts)
    )
    assert [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        ids_of(text) for text in texts
    ]


def test_cache_eviction_does_not_change_results():
    cache = TokenCache(lambda chunks: [chunk.upper().encode() for chunk in chunks], 700)
    for text in ("abcdef", "ghiabc", "", "xyzfed", "aabbzz"):
        data, offsets = flatten_bytes(pa.array([text]))
        assert cache.encode(data, offsets, data[1:] > 0).to_pylist() == [
            text.upper().encode()
        ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_byte_tokenizer(tokenizer_file("word_bpe_49k.json"))


def test_packs_sample_documents_with_little_padding(spark, supplied_dir, ids_of):
    docs = sorted(
        (doc["doc_id"], [*ids_of(doc["text"]), 0])
        for doc in load_sample_table("documents")
    )
    pieces = records(pack_document_pieces(spark, supplied_dir), "sequence_id", "offset")
    lengths = validate_and_count_lengths(pieces, docs)
    assert max(lengths.values()) <= 1024
    assert lengths.total() > 0.97 * 1024 * len(lengths)


def test_edge_case_packing_is_independent_of_partitioning(cramped_spark, path, ids_of):
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        *(f"Item {n}. " * (n % 9) for n in range(400)),
        "one",
        "two",
    ]
    doc_ids = [None, *range(-50, 3 * (len(texts) - 3) - 50, 3), 10**15, 10**15]
    docs_df = with_conflicting_columns(
        make_documents_df(cramped_spark, texts, doc_ids), "id_range", "start"
    )
    config = Packing(max_tokens=48, stretch_tokens=500, docs_per_range=40)
    pieces_df = pack_documents(docs_df, path, config).selectExpr(
        "*", "crc32(token_ids) AS ids_crc32"
    )
    expected = [
        (doc_id, [*ids_of(text), 0])
        for doc_id, text in zip(doc_ids, texts, strict=True)
    ]
    assert (
        max(
            validate_and_count_lengths(
                records(pieces_df, "sequence_id", "offset"), expected
            ).values()
        )
        <= 48
    )
    assert_same_rows(
        pack_documents(docs_df.repartition(5), path, config),
        pieces_df.drop("ids_crc32"),
    )
    assert pack_documents(docs_df.limit(0), path).isEmpty()


def test_splits_prefer_document_then_sentence_boundaries(spark, path, ids_of):
    texts = ["One two three.", "Four five. Six seven.", "A b c d e f. G h i j k l m."]
    pieces_df = pack_documents(
        make_documents_df(spark, texts), path, Packing(max_tokens=10)
    )
    sequences = records(assemble_sequences(pieces_df, 10), "sequence_id")
    assert [np.frombuffer(row["token_ids"], ID_TYPE).tolist() for row in sequences] == [
        [*ids_of(texts[0]), 0],
        [*ids_of(texts[1]), 0],
        ids_of("A b c d e f."),
        [*ids_of(" G h i j k l m."), 0],
    ]
    assert [row["padding"] for row in sequences] == [5, 3, 3, 1]


def test_power_of_two_length_is_not_padded(spark, path):
    pieces_df = pack_documents(make_documents_df(spark, ["one", "two"]), path)
    assert assemble_sequences(pieces_df).select("piece_lengths", "padding").first() == (
        [2, 2],
        0,
    )
