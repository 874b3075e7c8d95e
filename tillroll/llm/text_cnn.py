"""A convolutional text classifier in numpy (Kim, 2014).

A word's vector is the sum of two embeddings, looked up by the hashes of the word and of its stem.
Filters of several widths are convolved over the whole text, followed by global max pooling and a
logistic output layer. A single insult therefore has the same effect regardless of text length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.batches import TokenizedTexts, distinct, chunk_texts, hash_strings
from tillroll.llm.training import sigmoid

_EMBEDDING_DIM = 8
_WIDTHS, _FILTERS_PER_WIDTH = (1, 2, 3), 8
_MAX_KERNEL_WIDTH = max(_WIDTHS)
_STEM_LENGTH = 5
_WORD_BATCH_SIZE = 50_000
_MIN_EPOCHS, _MIN_STEPS = 3, 6000
_STEP_SIZE, _EMBEDDING_STEP_SIZE = 0.05, 0.005

# All filters are stored at the maximum width; this mask zeroes the unused weights of narrower ones.
_KERNEL_MASK = np.repeat(_WIDTHS, _FILTERS_PER_WIDTH)[:, None] > np.repeat(
    range(_MAX_KERNEL_WIDTH), _EMBEDDING_DIM
)


@dataclass
class TextCnn:
    """The CNN model. `hashes[i]` maps to `embeddings[i + 1]`; unknown hashes map to zero row 0."""

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: float

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, seed: int = 0) -> TextCnn:
        """Train on whole texts by stochastic gradient descent on the log loss.

        Max pooling passes gradient to one window per filter, so rare words in long texts would get
        almost none. The first dimension is therefore initialized from `_score_word_evidence`, and
        the first filter is initialized to read it. With no training texts, every score is 0.5.
        """
        rng = np.random.default_rng(seed)
        model = cls._untrained(_find_recurring_hashes(_iter_word_hashes(texts)), rng)
        examples = [model._rows(hashes) for hashes in _iter_word_hashes(texts)]
        if not examples:
            return model
        model.embeddings[:, 0] = _score_word_evidence(
            examples, labels, len(model.embeddings)
        )
        model.filters[0] = np.eye(1, _MAX_KERNEL_WIDTH * _EMBEDDING_DIM) * 3
        model.output[0] = 3
        model.output_bias = math.log(
            (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        )
        num_steps = max(_MIN_EPOCHS * len(examples), _MIN_STEPS)
        for step, index in enumerate(rng.permutation(num_steps) % len(examples)):
            model._learn(examples[index], labels[index], pace=1 - step / num_steps)
        return model

    def scores(self, texts: pa.Array) -> Iterator[float]:
        """Yield each text's probability of label 1. Texts without words are scored by the bias."""
        tokenized, hashes = _build_vocabulary(texts)
        vectors = self.embeddings[self._rows(hashes)].sum(axis=1)
        for text_vectors in tokenized.by_text(vectors):
            yield float(
                sigmoid(
                    float(self._pool(text_vectors)[0] @ self.output) + self.output_bias
                )
            )

    @classmethod
    def _untrained(cls, hashes: np.ndarray, rng: np.random.Generator) -> TextCnn:
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        embeddings = init_weights(0.02, len(hashes) + 1, _EMBEDDING_DIM)
        embeddings[0] = 0
        filters = init_weights(0.3, *_KERNEL_MASK.shape) * _KERNEL_MASK
        return cls(
            hashes,
            embeddings,
            filters,
            init_weights(0, len(filters)),
            init_weights(0.3, len(filters)),
            0,
        )

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        indices = self.hashes.searchsorted(hashes, "right").astype(np.int32)
        return (
            indices * (self.hashes[indices - 1] == hashes)
            if len(self.hashes)
            else indices
        )

    def _pool(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and the start index of that window."""
        pooled = np.zeros(len(self.filters), np.float32)
        starts = np.zeros(len(self.filters), int)
        for batch_start in range(0, len(vectors), _WORD_BATCH_SIZE):
            batch = _zero_pad(
                vectors[
                    batch_start : batch_start + _WORD_BATCH_SIZE + _MAX_KERNEL_WIDTH - 1
                ]
            )
            count = min(len(vectors) - batch_start, _WORD_BATCH_SIZE)
            windows = np.hstack(
                [batch[offset : offset + count] for offset in range(_MAX_KERNEL_WIDTH)]
            )
            feature_maps = self.filters @ windows.T
            max_indices = feature_maps.argmax(axis=1)
            max_values = (
                feature_maps[np.arange(len(max_indices)), max_indices]
                + self.filter_bias
            )
            starts = np.where(max_values > pooled, batch_start + max_indices, starts)
            pooled = np.maximum(max_values, pooled)
        return pooled, starts

    def _learn(self, token_ids: np.ndarray, label: int, pace: float) -> None:
        embeddings = self.embeddings
        pooled, starts = self._pool(
            embeddings.take(token_ids[:, 0], 0) + embeddings.take(token_ids[:, 1], 0)
        )
        error = pace * float(sigmoid(pooled @ self.output + self.output_bias) - label)
        conv_grad = error * self.output * (pooled > 0)
        window_token_ids = _zero_pad(token_ids)[
            starts[:, None] + np.arange(_MAX_KERNEL_WIDTH)
        ]
        windows = embeddings[window_token_ids].sum(axis=2).reshape(self.filters.shape)
        embedding_grad = (conv_grad[:, None] * self.filters).reshape(
            -1, _MAX_KERNEL_WIDTH, 1, _EMBEDDING_DIM
        )
        np.subtract.at(
            embeddings, window_token_ids, _EMBEDDING_STEP_SIZE * embedding_grad
        )
        embeddings[0] = 0
        self.filters -= _STEP_SIZE * conv_grad[:, None] * windows * _KERNEL_MASK
        self.filter_bias -= _STEP_SIZE * conv_grad
        self.output -= _STEP_SIZE * error * pooled
        self.output_bias -= _STEP_SIZE * error


def _build_vocabulary(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize the texts and hash the lowercase form and the stem of each distinct word."""
    tokenized = TokenizedTexts.split(
        pc.replace_substring_regex(texts, r"[^\pL\pM\pN ]+", " ")
    )
    lowercased = pc.utf8_lower(tokenized.distinct)
    stems = pc.utf8_slice_codeunits(lowercased, 0, _STEM_LENGTH).dictionary_encode()
    stem_hashes = ~hash_strings(stems.dictionary)[stems.indices.to_numpy()]
    return tokenized, np.column_stack([hash_strings(lowercased), stem_hashes])


def _iter_word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    for tokenized, hashes in map(_build_vocabulary, chunk_texts(texts)):
        yield from tokenized.by_text(hashes)


def _zero_pad(items: np.ndarray) -> np.ndarray:
    return np.vstack(
        [items, np.zeros((_MAX_KERNEL_WIDTH, items.shape[1]), items.dtype)]
    )


def _find_recurring_hashes(texts: Iterator[np.ndarray]) -> np.ndarray:
    """Return the sorted hashes that occur in at least two texts. The rest would only overfit."""
    buffer = bytearray()
    for text_hashes in texts:
        buffer += distinct(text_hashes).tobytes()
    hashes = np.frombuffer(buffer, np.uint64)
    hashes.sort()
    return distinct(hashes[1:][hashes[1:] == hashes[:-1]])


def _score_word_evidence(
    examples: Sequence[np.ndarray], labels: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Score each vocabulary entry from 0 to 1 by how strongly it alone predicts label 1.

    For a high score, most texts containing the word must be positive, by a margin that is
    significant given the vocabulary size, and other words must not explain those labels better.
    """
    doc_freq = np.zeros(vocab_size, int)
    for example in examples:
        doc_freq[distinct(example)] += 1
    doc_freq[0] = len(examples)
    positives = [distinct(examples[index]) for index in np.flatnonzero(labels)]
    token_ids = np.concatenate([np.zeros(0, np.int32), *positives])
    pos_freq = np.bincount(token_ids, minlength=vocab_size)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    precision = np.clip(pos_freq / doc_freq, prior, 1 - 1e-9)
    log_likelihood_ratio = pos_freq * np.log(precision / prior) + (
        doc_freq - pos_freq
    ) * np.log((1 - precision) / (1 - prior))
    text_ids = np.repeat(
        np.arange(len(positives)), [len(tokens) for tokens in positives]
    )
    return (
        precision**2
        * sigmoid(log_likelihood_ratio - math.log(vocab_size))
        * _fit_noisy_or(token_ids, text_ids, doc_freq) ** 0.25
    )


def _fit_noisy_or(
    token_ids: np.ndarray, texts: np.ndarray, doc_freq: np.ndarray
) -> np.ndarray:
    """Estimate each word's probability of causing label 1 from its occurrences in positive texts.

    Expectation maximization attributes a text's label to the words that explain it best, so words
    that merely co-occur with those get a probability near zero.
    """
    word_probs = np.full(len(doc_freq), 1e-3)
    word_probs[0] = 0
    for _ in range(30):
        text_probs = 1 - 0.99 * np.exp(
            np.bincount(texts, np.log1p(-word_probs)[token_ids])
        )
        word_probs *= np.bincount(token_ids, (1 / text_probs)[texts], len(doc_freq)) / (
            doc_freq + 3
        )
    return word_probs
