"""Toxicity scoring for documents, with per-language threshold calibration."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_texts
from tillroll.llm.columns import null_to_empty, with_struct_fields
from tillroll.llm.joins import lookup_join
from tillroll.llm.text_cnn import TextCnn
from tillroll.llm.training import SampleLimits, clean_labels, sample_labelled_texts
from tillroll.plans.scratch import materialize

_THRESHOLD_STEPS = 100
_CALIBRATION_DIVISOR = 8


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(10_000, 32 << 20),
    default_threshold: float = 0.7,
) -> DataFrame:
    """Train on `labels` (doc_id, toxic) and classify every row of `docs` (doc_id, text, lang).

    One eighth of the labelled ids is held out and used in full to calibrate the thresholds. The
    CNN is trained on a size-limited sample of the rest. Returns `doc_id`, `score` (a function of
    the text only), the language's `threshold`, and `flagged` (score >= threshold).

    Null and empty texts score the same as fully out-of-vocabulary text. A null `lang` is treated as
    its own language. Rows with null or duplicate ids are each scored. Other columns are ignored.
    With no labels, every score is 0.5.
    """
    valid_labels = materialize(clean_labels(labels, "toxic"))
    is_holdout = (
        F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(_CALIBRATION_DIVISOR))
        == 0
    )
    model = TextCnn.fit(
        *sample_labelled_texts(
            docs, valid_labels.filter(~is_holdout), limits, balanced=True
        )
    )
    scored = materialize(
        score_toxicity(docs, model).select(
            "doc_id", null_to_empty("lang").alias("lang"), "score"
        )
    )
    holdout = scored.join(valid_labels.filter(is_holdout), "doc_id")
    thresholds = tune_language_thresholds(holdout, default_threshold)
    with_thresholds = lookup_join(scored, thresholds, ["lang"], "left")
    return with_thresholds.fillna({"threshold": default_threshold}).selectExpr(
        "doc_id", "score", "threshold", "score >= threshold AS flagged"
    )


def score_toxicity(
    docs: DataFrame, model: TextCnn, text_col: str = "text"
) -> DataFrame:
    """Add or replace `score`, in [0, 1], computed over each full text. Requires no shuffle."""

    def score_batch(texts: pa.Array) -> Iterator[tuple]:
        return zip(model.scores(texts))

    return with_struct_fields(docs, map_texts(text_col, "score double", score_batch))


def tune_language_thresholds(
    scored: DataFrame, default_threshold: float, min_examples: int = 10
) -> DataFrame:
    """Return the `threshold` that maximizes F1 for each `lang`, given `score` and `label` columns.

    Thresholds are searched in steps of 0.01, and ties go to the one closest to the default.
    Languages with fewer than `min_examples` of either class are omitted. Scores are binned first,
    which avoids sorting all of a language's rows.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    histogram = scored.groupBy("lang", score_bin.alias("step")).agg(
        F.sum("label").alias("toxic"), F.count("*").alias("rows")
    )
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    metrics = candidates.groupBy(
        "lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(
        F.expr("sum(if(step >= cut, toxic, 0))").alias("caught"),
        F.expr("sum(if(step >= cut, rows, 0))").alias("flagged"),
        F.expr("sum(toxic)").alias("toxic"),
        F.expr("sum(rows - toxic)").alias("clean"),
    )
    f1 = F.expr("2 * caught / (flagged + toxic)")
    ranking_key = F.struct(
        f1, -F.abs(F.col("threshold") - default_threshold), "threshold"
    )
    return (
        metrics.filter(F.least("toxic", "clean") >= max(min_examples, 1))
        .groupBy("lang")
        .agg(F.max_by("threshold", ranking_key).alias("threshold"))
    )
