"""Test quality metrics against a reference implementation, and the classifier on held-out data."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_docs_df, prose, with_conflicting_columns
from tests.support import assert_rows_equal
from tillroll.llm import queries
from tillroll.llm.ngram_model import NgramModel, fit_platt_scaling
from tillroll.llm.quality import assess_quality, drop_low_quality, fit_quality_model
from tillroll.llm.training import sigmoid

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_expected_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, base_failed


def fit_dummy_model(labels=()):
    return NgramModel.fit(
        pa.array(["a"] * len(labels), pa.string()), np.array(labels, int)
    )


def test_edge_case_rows_match_reference_implementation(spark):
    rng = Random(0)
    texts = [
        None,
        "",
        " \n \n",
        "a\xa0b 😀\x1c <#>",
        "x\nx\r\nx\n x\n\n\n",
        "la " * 8,
        "la " * 9,
    ]
    texts += [
        prose(1, 19),
        prose(1, 20),
        prose(1, 20),
        prose(2, 300_000) + " " + prose(2, 8),
    ]
    texts += [
        f"{prose(3, 15)} {prose(4, n_filler)} {prose(3, 15)}" for n_filler in (69, 70)
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "\v"], [9, 2, 1], k=60)) for _ in range(100)
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [(None, text) for text in texts]), "kept", "n_words"
    )
    expected = [
        (
            *compute_expected_metrics(text or ""),
            not compute_expected_metrics(text or "")[-1],
        )
        for text in texts
    ]
    assert_rows_equal(
        assess_quality(docs_df, fit_dummy_model()).select(*METRIC_COLUMNS, "kept"),
        expected,
    )

    filtered_df = drop_low_quality(docs_df, fit_dummy_model())
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("kept"), [("kept",) for row in expected if row[-1]]
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([1, 1], 0.75), ([0, 0], 0.25)]
)
def test_single_class_model_predicts_smoothed_prior(spark, labels, expected):
    scored_df = assess_quality(
        make_docs_df(spark, [(1, prose(1))]), fit_dummy_model(labels)
    )
    assert_rows_equal(
        scored_df.select("probability", "kept"), [(expected, expected >= 0.5)]
    )


def test_platt_scaling_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 50_000)
    labels = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    assert fit_platt_scaling(margins, labels.astype(int)) == pytest.approx(
        (0.5, -1), abs=0.05
    )


def test_classifies_held_out_documents_correctly(spark, sample):
    docs_df, labels_df = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = assess_quality(docs_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    predictions_df = held_out_df.filter("NOT base_failed").select(
        "probability", "kept", "quality"
    )
    probability, y_pred, y_true = np.array(predictions_df.collect(), float).T
    assert (y_true == 0).sum() >= 10 and (y_pred == y_true).all()
    assert np.mean((probability - y_true) ** 2) < 0.01


def test_sample_matches_reference_implementation(spark, sample):
    docs_df = queries.read_table(spark, sample, "documents").select("doc_id", "text")
    expected = [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in docs_df.collect()
    ]
    assert_rows_equal(
        queries.quality_verdicts(spark, sample).select("doc_id", *METRIC_COLUMNS),
        expected,
    )
