"""Shingling, MinHash signatures and pairwise comparison of the texts within a tile."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.batches import TokenizedTexts, distinct, hash_ngrams

ANY_BAND = -1

_SHINGLE_BATCH_SIZE = 512
_VERIFICATION_MISS_RATE = 1e-7


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    `min_percent`. Texts with similarity s share no band with probability (1 - s^band_rows)^bands,
    which by default is 1.3e-7 at the threshold and falls steeply above it.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text with fewer than `shingle_words` words has one shingle; a text with no words has none.
        """
        for word_hashes in TokenizedTexts.split(pc.ascii_lower(texts)).hashes():
            yield distinct(
                hash_ngrams(
                    word_hashes, min(self.shingle_words, max(len(word_hashes), 1))
                )
            )

    def sketches(self, texts: pa.Array) -> Iterator[tuple[int, bytes]]:
        """Yield each text's shingle count and signature, which stores 16 bits per MinHash value.

        The hashes are a * x + b modulo 2^64 for odd a, a universal family in their leading bits.
        """
        shape = 2, self.bands * self.band_rows, 1
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            0, 2**64, shape, np.uint64
        )
        multipliers |= 1
        for shingles in self.shingle_sets(texts):
            min_hashes = np.full(len(multipliers), 2**64 - 1, np.uint64)
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashes = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
                hashes += offsets
                np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
            # Keep the middle bits, since the leading bits of a minimum are mostly zero.
            yield len(shingles), (min_hashes >> 20).astype("<u2").tobytes()

    def min_agreement(self) -> int:
        """Return how many signature values must match, for a false-negative rate of up to 1e-7."""
        n = self.bands * self.band_rows
        p = self.min_percent / 100
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(cdf <= _VERIFICATION_MISS_RATE for cdf in accumulate(binomial_pmf))

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty shingle sets meet the Jaccard similarity threshold."""
        n_shared = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * n_shared >= self.min_percent * (len(left) + len(right) - n_shared)


class TileMatcher:
    """Compares the left and right sides of a tile. Candidate pairs stay local to the task.

    Each row has a `node`, its `signature`, its currently known component (`group`), the LSH `band`
    that assigned it to the tile, and the flags `is_host` (left side) and `is_guest` (right side).
    """

    def __init__(self, minhash: MinHash) -> None:
        self._minhash = minhash
        self._min_agreement = minhash.min_agreement()

    def shortlist(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return the rows that pass signature verification with another row in the tile."""
        return tile.take(np.union1d(*self._candidates(tile)))

    def links(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return edges connecting all similar rows, verified on the full shingle sets of `text`."""
        shingles = list(self._minhash.shingle_sets(tile["text"]))
        groups = tile["group"].to_numpy().copy()
        verified_pairs = []
        for left, right in zip(
            *(side.tolist() for side in self._candidates(tile)), strict=True
        ):
            if groups[left] != groups[right] and self._minhash.are_similar(
                shingles[left], shingles[right]
            ):
                groups[groups == groups[right]] = groups[left]
                verified_pairs.append((left, right))
        edges = tile["node"].to_numpy()[np.array(verified_pairs, int).reshape(-1, 2)]
        return pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})

    def _candidates(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs that pass signature verification, highest agreement first.

        A pair that shares several bands is handled only by the tile of its first shared band.
        """
        is_left = tile["is_host"].to_numpy(zero_copy_only=False)
        left_idx = np.flatnonzero(is_left)[:, None]
        right_idx = np.flatnonzero(tile["is_guest"].to_numpy(zero_copy_only=False))
        groups = tile["group"].to_numpy()
        band = tile["band"].to_numpy()[left_idx]
        min_hashes = np.frombuffer(b"".join(tile["signature"].to_pylist()), "<u2")
        min_hashes = min_hashes.reshape(len(tile), self._minhash.bands, -1).transpose(
            2, 0, 1
        )
        band_matches = sum(
            (row[left_idx] == row[right_idx]).view(np.uint8) for row in min_hashes
        )
        first_band = (band_matches == self._minhash.band_rows).argmax(axis=2)
        agreement = band_matches.sum(axis=2, dtype=np.int32)
        rows, columns = np.nonzero(
            (agreement >= self._min_agreement)
            & ((band == first_band) | (band == ANY_BAND))
            & (groups[left_idx] != groups[right_idx])
            & (~is_left[right_idx] | (left_idx < right_idx))
        )
        sort_order = np.argsort(-agreement[rows, columns], kind="stable")
        return left_idx[rows[sort_order], 0], right_idx[columns[sort_order]]
