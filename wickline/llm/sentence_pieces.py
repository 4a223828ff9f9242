"""Encoding and decoding with a SentencePiece BPE model.

The sentencepiece library is only used to read the model file. `PrefixTable` does the encoding, and
token ids are stored as binary values as described in `token_memo`.
"""

from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wickline.llm.arrays import flatten_bytes, concat_runs, lengths_to_offsets
from wickline.llm.prefix_table import PrefixTable
from wickline.llm.tasks import cache_per_worker, with_computed_columns
from wickline.llm.token_memo import ID_TYPE, TokenCache

_SPACE_MARK = "▁"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")

# Models of another type, or with other whitespace or Unicode normalisation, encode this differently.
_PROBE_TEXT = "  Unbelievably ﬁne\tcafés,  tokenisations 1234\n\U0010fffd "


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback that escapes spaces and applies no other normalisation."""

    serialized: bytes

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a local model file, rejecting unsupported models. Executors do not need the file."""
        serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        if not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise ValueError(f"{path} has no byte fallback")
        ids = _Encoder(serialized, False).encode(pa.array([_PROBE_TEXT]))[0].as_py()
        if np.frombuffer(ids, ID_TYPE).tolist() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is not a merge-type model that leaves its input unchanged"
            )
        return cls(serialized)


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_column: str = "text", add_ends: bool = True
) -> DataFrame:
    """Replace each full text with its `token_ids`, adding BOS and EOS ids if `add_ends` is set.

    Null is treated as empty, runtime is linear in the text length, and there is no shuffle. Returns
    one row per input row, so duplicates are kept and empty input produces empty output. Other
    columns pass through, but an existing `token_ids` column is replaced.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _Encoder, model.serialized, add_ends
    )
    return with_computed_columns(
        docs,
        text_column,
        lambda texts: [get_encoder().encode(texts)],
        "token_ids binary",
        keep_input=False,
        slice_bytes=2 << 20,
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Replace `token_ids` with the decoded text, handling rows and columns like `encode_pieces`.

    Null decodes to an empty string, control ids are skipped, and each invalid UTF-8 byte becomes
    U+FFFD. An out-of-vocabulary id raises an error.
    """
    get_decoder = cache_per_worker(df.sparkSession, _Decoder, model.serialized)
    return with_computed_columns(
        df,
        "token_ids",
        lambda ids: [get_decoder().decode(ids)],
        f"`{text_column}` string",
        keep_input=False,
    )


def _pack_token_id(token_id: int) -> bytes:
    return token_id.to_bytes(ID_TYPE.itemsize, "little")


def _byte_ids(processor: SentencePieceProcessor) -> list[int]:
    return [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]


def _text_pieces(processor: SentencePieceProcessor) -> dict[int, str]:
    """Return the non-special pieces by token id, with space markers replaced by plain spaces."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    return {
        token_id: processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
        for token_id in range(len(processor))
        if not any(is_special(token_id) for is_special in special_checks)
    }


class _Encoder:
    def __init__(self, serialized: bytes, add_ends: bool) -> None:
        processor = SentencePieceProcessor(model_proto=serialized)
        pieces = _text_pieces(processor)
        self._table = PrefixTable(
            {text: processor.get_score(i) for i, text in pieces.items()}
        )
        self._ids = {text: _pack_token_id(i) for i, text in pieces.items()}
        self._byte_ids = [_pack_token_id(i) for i in _byte_ids(processor)]
        self._begin = _pack_token_id(processor.bos_id()) if add_ends else b""
        self._end = _pack_token_id(processor.eos_id()) if add_ends else b""
        self._memo = TokenCache(self._encode_chunks)
        # A token cannot span two characters if the byte pair at their boundary occurs in no piece.
        byte_pairs = {
            pair for text in pieces.values() for pair in pairwise(text.encode())
        }
        separable = np.ones((256, 256), bool)
        separable[tuple(zip(*byte_pairs, strict=True))] = False
        separable[:, 0x80:0xC0] = False
        self._separable = separable.ravel()

    def encode(self, texts: pa.Array) -> pa.Array:
        unescaped = pc.replace_substring(texts, _SPACE_MARK, " ").cast(pa.binary())
        dummy_prefix = pc.if_else(pc.equal(unescaped, b""), b"", b" ")
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(dummy_prefix, unescaped, b"")
        )
        split_mask = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        ids = self._memo.encode(data, offsets, split_mask)
        return pc.binary_join_element_wise(self._begin, ids, self._end, b"")

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        get_id, split = self._ids.get, self._table.split
        return [
            b"".join(
                [get_id(piece) or self._spelled_out(piece) for piece in split(chunk)]
            )
            for chunk in chunks
        ]

    def _spelled_out(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())


class _Decoder:
    def __init__(self, serialized: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=serialized)
        self._size = len(processor)
        self._is_control = np.array(
            [processor.is_control(i) for i in range(self._size)]
        )
        self._is_byte = np.array([processor.is_byte(i) for i in range(self._size)])
        surfaces = [b""] * self._size
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for byte, token_id in enumerate(_byte_ids(processor)):
            surfaces[token_id] = bytes([byte])
        initial_surfaces = surfaces.copy()
        for token_id, text in _text_pieces(processor).items():
            surfaces[token_id], initial_surfaces[token_id] = (
                text.encode(),
                text.removeprefix(" ").encode(),
            )
        # The second half holds each piece's start-of-text form, without the dummy prefix space.
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        ids = data.view(ID_TYPE).astype(np.int64)
        bounds = offsets // ID_TYPE.itemsize
        is_byte = self._is_byte[ids]
        is_control = self._is_control[ids]
        non_control_indices = np.append(np.flatnonzero(~is_control), len(ids))
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, bounds[:-1])
        ]
        ids[first_indices[first_indices < bounds[1:]]] += self._size
        surfaces = self._surfaces.take(ids)
        texts = [
            _decode_utf8(text) for text in concat_runs(surfaces, bounds).to_pylist()
        ]
        # A control id terminates a run of byte tokens, even though it produces no output.
        cumulative_breaks = lengths_to_offsets(np.roll(is_control, 1) & is_byte)
        for row in np.flatnonzero(np.diff(cumulative_breaks[bounds])):
            runs = groupby(surfaces[bounds[row] : bounds[row + 1]].to_pylist(), bool)
            texts[row] = "".join(_decode_utf8(b"".join(run)) for _, run in runs)
        return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
