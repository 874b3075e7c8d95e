"""Logistic regression on hashed word and character n-grams, with calibrated probabilities."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillroll.llm.batches import TokenizedTexts, hash_ngrams, chunk_texts
from tillroll.llm.training import sigmoid

_WORD_GRAMS, _CHARACTER_GRAMS = (1, 2), (1, 2, 3)
_HASH_BITS = 19
_NUM_FEATURES = (2 << _HASH_BITS) + 2
# Without scaling, thousands of n-grams overfit the few doubled-word examples before this single
# feature is learned.
_DOUBLED_SCALE = 4
_FOLDS = 4
_MIN_EPOCHS, _MIN_STEPS = 3, 5000
_STEP_SIZE, _WEIGHT_DECAY = 1.0, 1e-5


class Features(NamedTuple):
    """A text's sparse feature vector: distinct feature indices (`slots`) and their values."""

    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, text: str, word_hashes: np.ndarray) -> Features:
        """Build features as square roots of relative n-gram frequencies, to normalize for length.

        Word and character n-grams each use half of the hash space. Two extra features hold the
        intercept and the fraction of doubled words, which detects keyword stuffing with any word.
        """
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        doubled_ratio = np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / max(
            len(word_hashes), 1
        )
        indices = [[_NUM_FEATURES - 2, _NUM_FEATURES - 1]]
        values = [[1.0, _DOUBLED_SCALE * doubled_ratio]]
        word_ngrams = [hash_ngrams(word_hashes, n) for n in _WORD_GRAMS]
        char_ngrams = [hash_ngrams(code_points, n) for n in _CHARACTER_GRAMS]
        for namespace, ngrams in enumerate(
            map(np.concatenate, (word_ngrams, char_ngrams))
        ):
            hashed = (ngrams >> 64 - _HASH_BITS).astype(np.int32)
            unique_indices, counts = np.unique(hashed, return_counts=True)
            indices.append(unique_indices + (namespace << _HASH_BITS))
            values.append(np.sqrt(counts / max(len(ngrams), 1)))
        return cls(
            np.concatenate(indices, dtype=np.int32),
            np.concatenate(values, dtype=np.float32),
        )

    def margin(self, weights: np.ndarray) -> float:
        """Return the uncalibrated log-odds for the given weights."""
        return float(weights.take(self.slots) @ self.values)


@dataclass(frozen=True)
class NgramModel:
    """Hashed feature weights and the Platt scaling parameters that calibrate their margin."""

    weights: np.ndarray
    slope: float
    intercept: float

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray) -> NgramModel:
        """Average four cross-validation models and calibrate on their out-of-fold margins.

        With fewer than two classes, always predict the smoothed label mean (0.5 with no labels).
        """
        if len(set(labels.tolist())) < 2:
            log_odds = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
            return cls(_fit_sgd([], labels), 0.0, log_odds)
        examples = list(_extract_features(texts))
        folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
        margins, fold_weights = np.zeros(len(labels)), []
        for fold in range(_FOLDS):
            train_rows = np.flatnonzero(folds != fold)
            fold_weights.append(
                _fit_sgd([examples[row] for row in train_rows], labels[train_rows])
            )
            for row in np.flatnonzero(folds == fold):
                margins[row] = examples[row].margin(fold_weights[-1])
        return cls(np.mean(fold_weights, axis=0), *fit_platt_scaling(margins, labels))

    def probability(self, features: Features) -> float:
        """Return the calibrated probability that the text's label is 1."""
        return float(
            sigmoid(self.slope * features.margin(self.weights) + self.intercept)
        )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit to smoothed labels (Platt, 1999)."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(50):
        fitted = sigmoid(design @ coefs)
        hessian = design.T * (fitted * (1 - fitted)) @ design + 1e-3 * np.eye(2)
        coefs -= np.linalg.solve(hessian, design.T @ (fitted - targets)) / 2
    return float(coefs[0]), float(coefs[1])


def _extract_features(texts: pa.Array) -> Iterator[Features]:
    for chunk in chunk_texts(texts):
        yield from map(
            Features.of, chunk.to_pylist(), TokenizedTexts.split(chunk).hashes()
        )


def _fit_sgd(examples: Sequence[Features], labels: np.ndarray) -> np.ndarray:
    """Minimize log loss by stochastic gradient descent, decaying the learning rate to zero."""
    weights = np.zeros(_NUM_FEATURES, np.float32)
    n_steps = max(_MIN_EPOCHS * len(examples), _MIN_STEPS) if examples else 0
    for step in range(n_steps):
        row = step % len(examples)
        indices, values = examples[row]
        current = weights.take(indices)
        gradient = (
            float(sigmoid(current @ values) - labels[row]) * values
            + _WEIGHT_DECAY * current
        )
        weights[indices] = current - _STEP_SIZE * (1 - step / n_steps) * gradient
    return weights
