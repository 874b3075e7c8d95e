"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
directory and read back, so losing an executor never triggers recomputation of an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination,
    near_duplicates,
    quality,
    secret_scan,
    sentence_pieces,
)
from tillroll.llm.queries import load_piece_model, read_table
from tillroll.plans.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or classifier, including null and empty texts.

    The classifier is trained on the labelled documents in `sf_dir`. Without labels, only the rules
    apply.
    """
    training_dfs = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return quality.drop_low_quality(docs, quality.fit_quality_model(*training_dfs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near-duplicate texts, keeping the row with the smallest id per group.

    Null ids sort last. Texts that are null or contain no words are never grouped and always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and recompute `n_chars`. Null text stays null."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `lossless` (whether the ids decode to the original text).

    Null text is encoded as an empty string. Existing columns with these names are overwritten, and
    any `decoded` column is dropped.
    """
    encoded_df = sentence_pieces.encode_texts(docs, load_piece_model(), round_trip=True)
    return encoded_df.withColumn(
        "lossless", F.expr("decoded = coalesce(text, '')")
    ).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Extra columns pass through, and empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
