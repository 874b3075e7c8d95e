"""Score document quality with heuristic rules and a calibrated n-gram classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import TokenizedTexts, hash_ngrams, map_texts
from tillroll.llm.columns import unique_column_name, with_struct_fields
from tillroll.llm.ngram_model import Features, NgramModel
from tillroll.llm.training import SampleLimits, clean_labels, sample_labelled_texts

_SYMBOLS = "#*$%&|<>"
_WHITE_SPACE = " \t\n\v\f\r"
_REPEAT_WINDOW = 8

_ASSESSMENT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, base_failed boolean, kept boolean, probability double, grade string"""


@dataclass(frozen=True)
class Thresholds:
    """Heuristic rule limits, and the minimum probabilities to keep a text and to grade it high."""

    min_words: int = 20
    max_repeat_percent: int = 30
    keep: float = 0.5
    high: float = 0.9


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(4000, 16 << 20),
) -> NgramModel:
    """Fit on a bounded sample of the `docs` (doc_id, text) that have `labels` (doc_id, quality)."""
    return NgramModel.fit(
        *sample_labelled_texts(docs, clean_labels(labels, "quality"), limits)
    )


def assess_quality(
    docs: DataFrame,
    model: NgramModel,
    thresholds: Thresholds = Thresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics and a keep/drop decision for each full text. No shuffle is required.

    - `n_words` and `word_chars`: number of words (split on ASCII whitespace) and their code points.
    - `n_symbols`: number of characters from the set `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by an 8-gram that occurs more than once in the text.
    - `base_failed`: whether the text has too few words or too many repeated words.
    - `probability` and `grade`: probability of good quality, and its tier (low, medium or high).
    - `kept`: whether the text passes both the rules and the model.

    Null and empty texts have zero counts and fail the rules. Rows are scored independently,
    including duplicates. Existing columns with these names are replaced; all others pass through.
    """
    return with_struct_fields(
        docs, _build_assessment_column(text_col, model, thresholds)
    )


def drop_low_quality(
    docs: DataFrame,
    model: NgramModel,
    thresholds: Thresholds = Thresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `assess_quality` marks as kept, with only their original columns."""
    kept_col = unique_column_name(docs, "kept")
    flagged = docs.withColumn(
        kept_col, _build_assessment_column(text_col, model, thresholds)["kept"]
    )
    return flagged.filter(F.col(kept_col)).drop(kept_col)


def _build_assessment_column(
    text_col: str, model: NgramModel, thresholds: Thresholds
) -> Column:
    def assess_text(
        text: str, word_hashes: np.ndarray, word_lengths: np.ndarray
    ) -> tuple:
        n_words = len(word_hashes)
        n_repeated = _count_repeated_words(word_hashes)
        metrics = (
            n_words,
            word_lengths.sum(),
            sum(map(text.count, _SYMBOLS)),
            _count_duplicate_lines(text),
        )
        failed = (
            n_words < thresholds.min_words
            or 100 * n_repeated > thresholds.max_repeat_percent * n_words
        )
        prob = model.probability(Features.of(text, word_hashes))
        grade = (
            "low"
            if prob < thresholds.keep
            else "medium" if prob < thresholds.high else "high"
        )
        return *metrics, n_repeated, failed, not failed and grade != "low", prob, grade

    def assess_batch(texts: pa.Array) -> Iterator[tuple]:
        words = TokenizedTexts.split(texts)
        word_lengths = words.by_text(pc.utf8_length(words.distinct).to_numpy())
        return map(assess_text, texts.to_pylist(), words.hashes(), word_lengths)

    return map_texts(text_col, _ASSESSMENT_SCHEMA, assess_batch)


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(word_hashes: np.ndarray) -> int:
    ngrams = hash_ngrams(word_hashes, _REPEAT_WINDOW)
    sorted_ngrams = np.sort(ngrams)
    duplicates = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(np.isin(ngrams, duplicates))
    return _REPEAT_WINDOW + int(np.minimum(np.diff(starts), _REPEAT_WINDOW).sum())
