"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.llm.columns import null_to_empty
from tillroll.schemas import as_struct

# Intermediate arrays are many times larger than their text, so split Spark's batches to this size.
_CHUNK_BYTES = 256 << 10
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_texts(
    text: Column | str, fields: str, func: Callable[[pa.Array], Iterable[Sequence]]
) -> Column:
    """Apply `func` as an Arrow UDF and return a struct column with the given `fields`.

    `func` receives an array of complete texts and yields one tuple per text. Nulls become empty
    strings, and invalid UTF-8 bytes become replacement characters.
    """
    limit_arrow_batch_size(SparkSession.active())
    schema = as_struct(fields)
    arrow_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in chunk_texts(batch):
                yield pa.array(list(func(texts)), arrow_type)
        # Workers are reused and would otherwise hold unused Arrow memory during unrelated tasks.
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF twice.
    udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    return udf(F.make_valid_utf8(null_to_empty(text)))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch limit from Spark's 64 MB to 8 MB, unless set explicitly."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about 256 kB. Texts are never split, even if they are longer."""
    if len(texts):
        end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        split_indices = np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1
        for start, end in pairwise([0, *split_indices, len(texts)]):
            yield texts[start:end]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the numeric column `key`. Input must be sorted by `key`."""
    pending, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        ):
            if pending and keys[start] != current_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
            current_key = keys[start]
    if pending:
        yield pa.concat_batches(pending)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts, with each word stored as an index into the distinct words."""

    distinct: pa.Array
    positions: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on runs of ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        bounds = np.concatenate([[0], np.cumsum(is_word)])[
            token_lists.offsets.to_numpy()
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def by_text(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each text's words mapped to `values`, which has one entry per distinct word."""
        for start, end in pairwise(self.bounds):
            yield values[self.positions[start:end]]

    def hashes(self) -> Iterator[np.ndarray]:
        """Yield each text's words as 64-bit hashes."""
        return self.by_text(hash_strings(self.distinct))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_ngrams(tokens: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of every n-gram in an array of unsigned integers."""
    num_ngrams = max(len(tokens) - n + 1, 0)
    hashes = np.full(num_ngrams, n, np.uint64)
    for offset in range(n):
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
        hashes += tokens[offset : offset + num_ngrams]
    return hashes * _HASH_MULTIPLIER


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes this is many times faster than `np.unique`."""
    ordered = np.sort(values, axis=None)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
