"""BPE encoding by dynamic programming over text prefixes, and the matching decoder.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
compatible, meaning that encoding their concatenation returns the same two pieces. Dropping the last
piece of an encoding therefore leaves the encoding of a shorter prefix. Each prefix has a unique
last piece: the one ending there that is compatible with the preceding prefix's last piece. An
Aho-Corasick automaton finds candidates in one pass, and backtracking through the table of last
pieces recovers the ids.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np

from tillroll.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel

_SPACE = "▁"
_NO_MERGE = -math.inf
# Per-task cache limits, about 50 MB in total. A cache is cleared when it is full.
_WORDS_REMEMBERED = 250_000
_PAIRS_REMEMBERED = 400_000

# Decoding uses lone surrogates as placeholders: U+DC80 to U+DCFF for raw bytes, and U+D800 for a
# control piece, which terminates a run of bytes.
_CONTROL_MARK = "\ud800"
_INVALID_UTF8_BYTES = re.compile("[\udc80-\udcff]+")


class _BoundedCache(dict):
    """Memoizes a function for a bounded number of short string keys."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: str):
        value = self._compute(key)
        if len(self) >= _WORDS_REMEMBERED:
            self.clear()
        if len(key) <= 32:
            self[key] = value
        return value


class _MergeState(NamedTuple):
    """The state at one step of merging a piece from its characters."""

    first: str
    last: str
    next_score: float


class PieceEncoder:
    """Encodes text to the same token ids as SentencePiece with sampling disabled."""

    def __init__(self, model: PieceModel) -> None:
        packed_ids = [index.to_bytes(4, "little") for index in range(len(model.pieces))]
        entries = list(
            zip(model.pieces, model.scores, model.kinds, packed_ids, strict=True)
        )
        self._scores = {
            piece: score for piece, score, kind, _ in entries if kind == NORMAL
        }
        self._ids = {
            piece: packed_id for piece, _, kind, packed_id in entries if kind == NORMAL
        }
        self._byte_ids = {
            _parse_byte_piece(piece): packed_id
            for piece, _, kind, packed_id in entries
            if kind == BYTE
        }
        self._begin = packed_ids[model.begin_id]
        self._end = packed_ids[model.end_id]
        self._prefix = " " if model.dummy_prefix else ""
        self._automaton = ahocorasick.Automaton()
        for piece in self._scores:
            if len(piece) > 1:
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        # Encode and cache each word separately if no piece spans a word boundary.
        boundary_pattern = re.compile(f"[^{_SPACE}]{_SPACE}|.\n|\n.", re.DOTALL)
        split_by_word = not any(map(boundary_pattern.search, self._scores))
        word_pattern = " *+[^ \n]+| +|\n"
        self._segments = re.compile(word_pattern if split_by_word else "(?s).+")
        self._stages = _BoundedCache(self._merge_stages)
        self._can_follow: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self._pairs_tested = 0
        self._encoded = _BoundedCache(self._encode_segment)

    def encode(self, text: str) -> bytes:
        """Return the token ids, including BOS and EOS, as little-endian 32-bit integers."""
        prefixed_text = self._prefix + text.replace(_SPACE, " ") if text else ""
        segments = map(self._encoded.__getitem__, self._segments.findall(prefixed_text))
        return b"".join([self._begin, *segments, self._end])

    def _encode_segment(self, segment: str) -> bytes:
        text = segment.replace(" ", _SPACE)
        # last_piece[i] ends text[: i + 1]: a single character, unless a longer piece is compatible.
        last_piece, resolved_end = [*text, ""], -1
        for end, piece in self._automaton.iter(text) if len(self._automaton) else ():
            if end != resolved_end:
                prev_piece = last_piece[end - len(piece)]
                cached = self._can_follow[piece].get(prev_piece)
                if self._test_pair(prev_piece, piece) if cached is None else cached:
                    last_piece[end], resolved_end = piece, end
        ids, end = [], len(text) - 1
        while end >= 0:
            piece = last_piece[end]
            ids.append(
                self._ids.get(piece)
                or b"".join(map(self._byte_ids.get, piece.encode()))
            )
            end -= len(piece)
        return b"".join(reversed(ids))

    def _test_pair(self, prev_piece: str, piece: str) -> bool:
        self._pairs_tested += 1
        if self._pairs_tested % _PAIRS_REMEMBERED == 0:
            self._can_follow.clear()
        return self._can_follow[piece].setdefault(
            prev_piece, self._stay_apart(prev_piece, piece)
        )

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Return whether two adjacent pieces are compatible.

        Replays the merges of both, highest score first and leftmost on ties. They are compatible
        unless a merge across their boundary would apply. An empty `prev_piece` represents the start
        of the text.
        """
        right_states = self._stages[piece]
        if not prev_piece or not right_states:
            return bool(right_states)
        left_states = iter(self._stages[prev_piece])
        right_states = iter(right_states)
        left = next(left_states)
        right = next(right_states)
        while True:
            boundary_score = self._scores.get(left.last + right.first, _NO_MERGE)
            if boundary_score > left.next_score and boundary_score >= right.next_score:
                return False
            if left.next_score < right.next_score:
                right = next(right_states)
            elif left.next_score > _NO_MERGE:
                left = next(left_states)
            else:
                return True

    def _merge_stages(self, piece: str) -> list[_MergeState]:
        """Return the merge states that build a piece, or an empty list if it is unreachable."""
        symbols, states = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, _NO_MERGE)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=_NO_MERGE)
            states.append(_MergeState(symbols[0], symbols[-1], best_score))
            if best_score == _NO_MERGE:
                return states if len(symbols) == 1 else []
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class PieceDecoder:
    """Decodes token ids to the same text as SentencePiece."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._surfaces = np.array(
            list(map(self._surface, model.pieces, model.kinds)), object
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode ids, skipping control tokens and replacing each invalid UTF-8 byte with U+FFFD."""
        model = self._model
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(model.pieces):
            raise ValueError("a token id lies outside the vocabulary")
        text = "".join(self._surfaces[ids].tolist())
        text = _INVALID_UTF8_BYTES.sub(_decode_byte_run, text).replace(
            _CONTROL_MARK, ""
        )
        first_piece = next(
            (model.pieces[i] for i in ids if model.kinds[i] != CONTROL), ""
        )
        return (
            text[1:] if model.dummy_prefix and first_piece.startswith(_SPACE) else text
        )

    def _surface(self, piece: str, kind: int) -> str:
        if kind == BYTE:
            return bytes([_parse_byte_piece(piece)]).decode(errors="surrogateescape")
        if kind == UNKNOWN:
            return self._model.unknown_surface
        return _CONTROL_MARK if kind == CONTROL else piece.replace(_SPACE, " ")


def _parse_byte_piece(piece: str) -> int:
    return int(piece.strip("<>"), 16)


def _decode_byte_run(run: re.Match) -> str:
    text = run[0].encode(errors="surrogateescape").decode(errors="surrogateescape")
    return _INVALID_UTF8_BYTES.sub(lambda match: "�" * len(match[0]), text)
