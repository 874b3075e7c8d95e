"""Tests for the toxicity classifier. Made-up nonsense words stand in for toxic terms."""

from copy import deepcopy
from random import Random
from shutil import copyfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    TABLE_SCHEMAS,
    make_docs_df,
    prose,
    with_conflicting_columns,
    random_words,
    write_corpus,
)
from tests.support import assert_rows_equal, make_df, rows
from tillroll.llm import queries, text_cnn
from tillroll.llm.text_cnn import TextCnn
from tillroll.llm.toxicity import (
    classify_toxicity,
    tune_language_thresholds,
    score_toxicity,
)
from tillroll.llm.training import SampleLimits, clean_labels, sample_labelled_texts


def make_text_with_phrase(phrase, seed):
    words = random_words(seed, 40)
    words.insert(Random(seed).randrange(40), phrase)
    return " ".join(words)


def fit_text_cnn(labelled_phrases, num_examples=600):
    examples = [Random(seed).choice(labelled_phrases) for seed in range(num_examples)]
    texts = [
        make_text_with_phrase(phrase, f"text{seed}")
        for seed, (phrase, _) in enumerate(examples)
    ]
    return TextCnn.fit(pa.array(texts), np.array([label for _, label in examples]))


def scores(model, *texts):
    return list(model.scores(pa.array(texts)))


@pytest.fixture(scope="module")
def model():
    return fit_text_cnn([("grolph", 1), ("snarfblat", 1), *[("", 0)] * 4])


def test_detects_toxic_term_across_positions_spellings_and_text_lengths(spark, model):
    long_text = prose("long", 120_000)
    toxic_texts = ["GROLPH!!", "you,grolphs", f"{long_text} snarfblat"]
    input_rows = [(1, text) for text in toxic_texts] + [
        (None, text) for text in (None, "", "?!", long_text)
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(make_docs_df(spark, input_rows), "score"), model
    )
    predictions_df = scored_df.select(
        "doc_id", F.col("score") >= 0.7, F.col("score").between(0, 1)
    )
    assert_rows_equal(predictions_df, [(1, True, True)] * 3 + [(None, False, True)] * 4)


def test_wider_filters_learn_word_order():
    model = fit_text_cnn([("wug blick", 1), ("blick wug", 0), ("wug", 0), ("blick", 0)])
    texts = (
        make_text_with_phrase(phrase, "new")
        for phrase in ("wug blick", "blick wug", "wug")
    )
    toxic_score, *benign_scores = scores(model, *texts)
    assert toxic_score > 0.7 > 0.3 > max(benign_scores)


def test_training_step_matches_numerical_log_loss_gradient(model):
    text = make_text_with_phrase("grolph", 1)
    example = model._rows(next(text_cnn._iter_word_hashes(pa.array([text]))))
    initial_model = deepcopy(model)
    initial_model.output_bias -= 6
    updated_model = deepcopy(initial_model)
    updated_model._learn(example, 0, pace=1)
    learning_rates = {
        "filters": text_cnn._STEP_SIZE,
        "output": text_cnn._STEP_SIZE,
        "embeddings": text_cnn._EMBEDDING_STEP_SIZE,
    }
    for name, rate in learning_rates.items():
        gradient = (getattr(initial_model, name) - getattr(updated_model, name)) / rate
        max_index, losses = np.abs(gradient).argmax(), []
        for epsilon in (1e-3, -1e-3):
            perturbed_model = deepcopy(initial_model)
            getattr(perturbed_model, name).flat[max_index] += epsilon
            losses.append(-np.log(1 - scores(perturbed_model, text)[0]))
        assert gradient.flat[max_index] == pytest.approx(
            (losses[0] - losses[1]) / 2e-3, rel=0.05
        )


def test_tunes_threshold_per_language(spark):
    examples = [
        ("en", 0.95, 1),
        ("en", 0.845, 0),
        ("de", 0.405, 1),
        ("de", 0.1, 0),
    ] * 10
    examples += [("fr", 1.0, 1), ("fr", 0.0, 0)] * 10 + [
        ("rare", 0.2, 1),
        ("rare", 0.1, 0),
    ]
    scored_df = make_df(spark, examples, "lang string, score double, label int")
    assert_rows_equal(
        tune_language_thresholds(scored_df, 0.7),
        [("en", 0.85), ("de", 0.4), ("fr", 0.7)],
    )


def test_training_sample_respects_limits_and_excludes_invalid_labels(spark):
    label_rows = [(n, None, n % 5 == 0) for n in range(100)] + [
        (0, 1, 0),
        (1, 1, 0),
        (None, 1, 1),
    ]
    label_rows = [
        (doc_id, quality, int(toxic)) for doc_id, quality, toxic in label_rows
    ] + [(100, 1, None)]
    labels_df = clean_labels(
        make_df(spark, label_rows, TABLE_SCHEMAS["labels"]), "toxic"
    )
    assert sorted(row.doc_id for row in labels_df.collect()) == list(range(1, 100))
    docs_df = make_docs_df(spark, [(n, f"text {n:05d}") for n in range(101)] * 2)
    texts, classes = sample_labelled_texts(
        docs_df, labels_df, SampleLimits(20, 1000), balanced=True
    )
    assert (len(set(texts.to_pylist())), classes.sum()) == (20, 10)
    assert (
        len(sample_labelled_texts(docs_df, labels_df, SampleLimits(50, 125))[0]) == 12
    )


def test_score_defaults_to_one_half_without_labels(spark):
    input_rows = [(1, "a", "en", None, None)] * 2 + [(None, None, None, None, None)]
    docs_df = with_conflicting_columns(
        make_df(spark, input_rows, TABLE_SCHEMAS["documents"]), "label", "threshold"
    )
    classified_df = classify_toxicity(
        docs_df, make_df(spark, [], TABLE_SCHEMAS["labels"])
    )
    assert_rows_equal(
        classified_df, [(doc_id, 0.5, 0.7, False) for doc_id in (1, 1, None)]
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir)
    labels_df = queries.read_table(spark, data_dir, "labels")
    held_out_df = (
        scored_df.filter("held_out")
        .join(labels_df, "doc_id")
        .select("score", "predicted", "toxic")
    )
    score, predicted, toxic = np.array(held_out_df.collect()).T
    assert np.mean(score[toxic == 1, None] > score[toxic == 0]) > 0.95
    assert 2 * (predicted * toxic).sum() / (predicted + toxic).sum() > 0.85

    write_corpus(
        tmp_path,
        labels=labels_df.join(scored_df.filter("held_out"), "doc_id", "anti").collect(),
    )
    copyfile(f"{data_dir}/documents.parquet", tmp_path / "documents.parquet")
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), rows(scored_df))
