"""Byte-level BPE tokenization with the `tokenizers` library, and sentence boundary detection."""

import json
import re
import string
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wickline.llm.arrays import flatten_bytes
from wickline.llm.token_memo import ID_TYPE, TokenCache

_WHITESPACE_BYTES = list(b" \t\n\v\f\r")
_LETTERS = list(string.ascii_letters.encode())
_SYMBOLS = list((string.digits + string.punctuation).encode())

# A word of Latin letters, which the pre-tokenizer passes to the BPE model without splitting.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Added tokens that the splitting logic supports: bracketed ASCII, such as <|endoftext|>.
_CONTROL_TOKEN = re.compile(r"[<\[][!-~]+[>\]]")

# A byte-level vocabulary maps non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]

# Terminators that end a sentence only when followed by a space, and those that always end one.
_SENTENCE_ENDINGS = (".", "!", "?", '."', '!"', '?"', "…")
_HARD_SENTENCE_ENDINGS = ("\n", "。")

# Keep the cache small: each worker has its own, and rare words are cheap to re-encode.
_MAX_CACHE_BYTES = 48 << 20


def load_byte_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition and validate that it uses GPT-2 pre-tokenization."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(config[name] for name in ("normalizer", "truncation", "padding"))
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
        and all(
            _CONTROL_TOKEN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return definition


class ByteTokenizer:
    """Tokenizer with a per-word cache that yields the same IDs as `tokenizers` on whole texts."""

    def __init__(self, definition: str) -> None:
        self._library = Tokenizer.from_str(definition)
        self._memo = TokenCache(self._encode_chunks, _MAX_CACHE_BYTES)
        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        self._separable = _separable_pairs([token.encode() for token in added_tokens])
        token_texts = [
            self._library.decode([i]) for i in range(self._library.get_vocab_size())
        ]
        self._is_stop = np.array(
            [text.endswith(_SENTENCE_ENDINGS) for text in token_texts]
        )
        self._is_full_stop = np.array(
            [text.endswith(_HARD_SENTENCE_ENDINGS) for text in token_texts]
        )
        self._is_spaced = np.array([text.startswith(" ") for text in token_texts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        id_bytes, byte_offsets = flatten_bytes(
            self._memo.encode(data, offsets, self._cuts(data))
        )
        return id_bytes.view(ID_TYPE), byte_offsets // ID_TYPE.itemsize

    def sentence_starts(self, ids: np.ndarray) -> np.ndarray:
        """Return the indices of tokens that follow a sentence ending or line break."""
        prev_ids, next_ids = ids[:-1], ids[1:]
        is_boundary = self._is_stop.take(prev_ids, mode="clip") & self._is_spaced.take(
            next_ids, mode="clip"
        )
        return (
            np.flatnonzero(is_boundary | self._is_full_stop.take(prev_ids, mode="clip"))
            + 1
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of adjacent byte pairs where the tokenizer is guaranteed to split."""
        # Treat the second byte of an accented Latin letter (U+00C0 to U+00FF) as an ASCII letter.
        ends_letter = (np.roll(data, 1) == 0xC3) & (data != 0x97) & (data != 0xB7)
        prev_bytes = np.where(ends_letter, ord("A"), data)[:-1].astype(np.uint16)
        split_mask = self._separable[prev_bytes << 8 | data[1:]]
        # A single newline between two visible characters is a separate token.
        is_visible = (data[2:] - np.uint8(ord("!")) <= ord("~") - ord("!")) | (
            data[2:] == 0xC3
        )
        split_mask[1:] |= split_mask[:-1] & (data[1:-1] == ord("\n")) & is_visible
        return split_mask

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        # Calling the BPE model directly skips offset tracking, which dominates the encoding cost.
        tokenize = self._library.model.tokenize
        packed_ids = []
        for chunk in chunks:
            if _PLAIN_WORD.fullmatch(chunk):
                byte_level_text = (
                    chunk.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
                ids = [token.id for token in tokenize(byte_level_text)]
            else:
                ids = self._library.encode(chunk, add_special_tokens=False).ids
            packed_ids.append(struct.pack(f"<{len(ids)}I", *ids))
        return packed_ids


def _separable_pairs(added_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs that the tokenizer always splits.

    It splits before whitespace that follows non-whitespace, and at the end of a run of letters.
    A non-ASCII byte may be part of whitespace or a letter, so no split is guaranteed next to one.
    """
    separable = np.zeros((256, 256), bool)
    separable[np.ix_(_LETTERS + _SYMBOLS, _WHITESPACE_BYTES)] = True
    separable[np.ix_(_LETTERS, _SYMBOLS)] = True
    for token in added_tokens:
        separable[list(token[:-1]), list(token[1:])] = False
    return separable.ravel()
