"""Size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import null_to_empty
from tillroll.plans.scratch import checkpoint


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and total text bytes to collect for training. Texts are never truncated."""

    rows: int
    text_bytes: int


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and a 0/1 `label`, dropping other values and ids with conflicting labels."""
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("share"))
    return mean_labels.filter("share IN (0, 1)").selectExpr(
        "doc_id", "int(share) AS label"
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, balanced: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Return a deterministic, hash-based sample of distinct texts and their labels.

    `labels` is the output of `clean_labels`. If `balanced`, each class gets half of the row limit.
    Texts larger than a tenth of the byte limit are skipped.
    """

    def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
        return df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    if balanced:
        class_samples = (
            sample_by_hash(labels.filter(F.col("label") == label), limits.rows // 2)
            for label in (0, 1)
        )
        sampled_labels = DataFrame.union(*class_samples)
    else:
        sampled_labels = sample_by_hash(labels, limits.rows)
    texts = checkpoint(
        docs.select("doc_id", F.make_valid_utf8(null_to_empty("text")).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.octet_length("text") <= limits.text_bytes // 10)
        .select("text", "label")
        .distinct()
        .withColumn("rank", F.xxhash64("text", "label"))
    )
    sizes = (
        texts.select("rank", F.octet_length("text"))
        .orderBy("rank")
        .limit(limits.rows)
        .collect()
    )
    num_rows = np.searchsorted(
        np.cumsum([size for _, size in sizes]), limits.text_bytes, "right"
    )
    if not num_rows:
        return pa.array([], pa.string()), np.zeros(0, int)
    sample = (
        texts.filter(F.col("rank") <= sizes[num_rows - 1].rank)
        .orderBy("rank")
        .toArrow()
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def sigmoid(logit: np.ndarray | float) -> np.ndarray | float:
    """Convert log-odds to a probability without risk of overflow."""
    return 0.5 + 0.5 * np.tanh(logit / 2)
