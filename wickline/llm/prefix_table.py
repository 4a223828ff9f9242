"""Byte-pair encoding (BPE) in a single left-to-right pass, without applying merges to the input.

A token sequence is a valid BPE encoding if and only if each adjacent pair is the encoding of its
concatenated text. Every prefix therefore has a unique last token: of the pieces ending at that
position, the one that is compatible with the last token of the preceding prefix.
"""

import math
from collections.abc import Mapping
from itertools import pairwise
from sys import intern

import ahocorasick

_MAX_CACHED_PAIRS = 1 << 18

# One step in merging a piece from its characters: (first symbol, last symbol, next merge score).
Stage = tuple[str, str, float]


class PrefixTable:
    """Tokenizer equivalent to applying BPE merges by descending score, leftmost first on ties."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._stages: dict[str, list[Stage]] = {}
        self._judged: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece in {*scores, *"".join(scores)}:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split text into pieces. An out-of-vocabulary character becomes its own piece."""
        # `last_token[n]` holds the last token in the encoding of the first n characters.
        last_token = [""] * (len(text) + 1)
        pair_cache = self._judged
        for end, piece in self._automaton.iter(text):
            if not last_token[end + 1]:
                pair = last_token[end + 1 - len(piece)], piece
                is_valid = pair_cache.get(pair)
                if is_valid or (is_valid is None and self._judge(*pair)):
                    last_token[end + 1] = piece
        pieces, remaining = [], len(text)
        while remaining:
            piece = last_token[remaining] or text[remaining - 1]
            pieces.append(piece)
            remaining -= len(piece)
        return pieces[::-1]

    def _judge(self, left: str, right: str) -> bool:
        """Check and cache whether `right` can follow `left`, or come first if `left` is empty."""
        if len(self._judged) >= _MAX_CACHED_PAIRS:
            self._judged.clear()
        merges_fully = self._stages_of(right)[-1][0] == right
        is_valid = merges_fully and (not left or self._compatible(left, right))
        self._judged[left, right] = is_valid
        return is_valid

    def _compatible(self, left: str, right: str) -> bool:
        """Replay the merges of both pieces and check that no merge crosses the token boundary."""
        left_stages = iter(self._stages_of(left))
        right_stages = iter(self._stages_of(right))
        _, left_symbol, left_score = next(left_stages)
        right_symbol, _, right_score = next(right_stages)
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_symbol, _, right_score = next(right_stages)
            elif left_score > -math.inf:
                _, left_symbol, left_score = next(left_stages)
            else:
                return True

    def _stages_of(self, piece: str) -> list[Stage]:
        if piece not in self._stages:
            self._stages[piece] = self._merge_stages(list(piece))
        return self._stages[piece]

    def _merge_stages(self, symbols: list[str]) -> list[Stage]:
        stages = []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            stages.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return stages
            index = scores.index(best_score)
            symbols[index : index + 2] = [intern(symbols[index] + symbols[index + 1])]
