"""Detect credentials in text using known patterns and Shannon entropy."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_texts
from tillroll.llm.columns import unique_column_name, with_struct_fields


class Span(NamedTuple):
    """A secret's kind and location, as zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


class SecretPattern(NamedTuple):
    """A regex whose only capture group is a secret if it has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """An alphabet with its sliding window size and entropy threshold in bits per character."""

    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        8,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 16),
    SecretPattern("hex", r"([0-9a-f][0-9a-f]{31,})", 32),
)

# Hexadecimal, base32, lowercase base36 and base64. A window's entropy cannot exceed log2 of its
# length, so each threshold is set slightly below the entropy that random windows reach.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", 32, 3.1),
    CharacterClass("A-Z2-7", 24, 3.7),
    CharacterClass("a-z0-9", 24, 3.8),
    CharacterClass(r"A-Za-z0-9+/_\-", 20, 3.8),
)

_PLACEHOLDER = "(?:example|placeholder|xxxxxx|abcdefgh|01234567)"
_LONG_PART_WITHOUT_PLACEHOLDER = (
    f"(?<![a-z0-9])(?![a-z0-9]*{_PLACEHOLDER})[a-z0-9]{{20}}"
)

# High-entropy strings that are not secrets. Each pattern must match the entire candidate.
ALLOW_LIST = (
    # Identifiers and paths made of words and short numbers.
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z])|[0-9]++(?![A-Za-z]{1,3}+(?:[0-9]|$))"
    r"|[/_+-](?:[A-Za-z][0-9]*+(?![A-Za-z]))?)++",
    # UUIDs.
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    # Integrity hashes of scripts and packages.
    r"sha(?:1|256|384|512)-.*",
    # Placeholders and alphabet sequences, unless another part of the path or name may be a key.
    f"(?i:(?!.*{_LONG_PART_WITHOUT_PLACEHOLDER}).*{_PLACEHOLDER}.*)",
)


@dataclass(frozen=True)
class SecretScanner:
    """A configurable secret detector. The allow list applies only to entropy-based findings.

    With `whole_matches`, the span of a pattern match also covers its prefix, such as `token=`.
    """

    forms: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def spans(self, text: str) -> list[Span]:
        """Return all secret spans sorted by start, then in `forms` order, with `entropy` last.

        A high-entropy string contained in a pattern match is not reported again.
        """
        pattern_spans = [
            Span(rule.kind, *match.span(0 if self.whole_matches else 1))
            for rule in self.forms
            for match in re.finditer(rule.pattern, text)
            if len(match[1]) >= rule.min_length
        ]
        pattern_spans.sort(key=lambda span: span.start)
        starts = [span.start for span in pattern_spans]
        max_ends = list(
            accumulate((span.end for span in pattern_spans), max, initial=0)
        )
        entropy_spans = [
            Span("entropy", start, end)
            for start, end in _merge_ranges(self._random_strings(text))
            if max_ends[bisect_right(starts, start)] < end
        ]
        return sorted(pattern_spans + entropy_spans, key=lambda span: span.start)

    def redact(self, text: str, marker: str) -> str:
        """Replace each secret with `marker`. Overlapping secrets share a single marker."""
        segments, position = [], 0
        for start, end in _merge_ranges(
            (span.start, span.end) for span in self.spans(text)
        ):
            segments.append(text[position:start])
            position = end
        return marker.join([*segments, text[position:]])

    def _random_strings(self, text: str) -> Iterator[tuple[int, int]]:
        if not self.classes:
            return
        any_class = (
            "[" + "".join(char_class.alphabet for char_class in self.classes) + "]"
        )
        min_window = min(char_class.window for char_class in self.classes)
        for candidate in re.finditer(
            f"(?<!{any_class}){any_class}{{{min_window},}}", text
        ):
            if self._is_allowed(candidate[0]):
                continue
            for alphabet, window, min_bits in self.classes:
                for run in re.finditer(f"[{alphabet}]{{{window},}}", candidate[0]):
                    is_high_entropy = any(
                        bits >= min_bits for bits in window_entropies(run[0], window)
                    )
                    if is_high_entropy and not self._is_allowed(run[0]):
                        yield candidate.start() + run.start(), candidate.start() + run.end()

    def _is_allowed(self, candidate: str) -> bool:
        return any(re.fullmatch(pattern, candidate) for pattern in self.allow_list)


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), text_col: str = "text"
) -> DataFrame:
    """Add a `secrets` column with the kind, start and end of every secret, without a shuffle.

    Null and empty texts give an empty array. Each row is scanned in full and independently, even
    duplicates. An existing `secrets` column is replaced; others pass through, nulls included.
    """

    def scan_batch(texts: pa.Array) -> Iterator[tuple]:
        for text in texts.to_pylist():
            yield (scanner.spans(text),)

    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_struct_fields(docs, map_texts(text_col, schema, scan_batch))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    marker: str = "[REDACTED]",
    text_col: str = "text",
) -> DataFrame:
    """Replace every secret with `marker`, preserving all rows, columns and null texts."""

    def redact_batch(texts: pa.Array) -> Iterator[tuple]:
        for text in texts.to_pylist():
            redacted = scanner.redact(text, marker)
            yield (None if redacted == text else redacted,)

    redacted_col = unique_column_name(docs, "changed")
    scanned_df = with_struct_fields(
        docs, map_texts(text_col, f"{redacted_col} string", redact_batch)
    )
    return scanned_df.withColumn(text_col, F.coalesce(redacted_col, text_col)).drop(
        redacted_col
    )


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window over the text.

    For window size w and character counts c, the entropy is log w - (sum of c log c) / w. Each step
    changes only two terms of the sum, so it is updated incrementally.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    counts: Counter[str] = Counter()
    total = 0.0
    for end, char_in in enumerate(text, start=1):
        total += terms[counts[char_in] + 1] - terms[counts[char_in]]
        counts[char_in] += 1
        if end >= window:
            yield math.log2(window) - total / window
            char_out = text[end - window]
            total += terms[counts[char_out] - 1] - terms[counts[char_out]]
            counts[char_out] -= 1


def _merge_ranges(ranges: Iterator[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
