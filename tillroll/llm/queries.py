"""Queries that run the corpus operators on a data directory and return compact, auditable results.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `benchmark` (item_id, text) and `pages` (page_id, url, html), each as `NAME.parquet`.
"""

from __future__ import annotations

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination,
    main_text,
    near_duplicates,
    quality,
    secret_scan,
    sentence_pieces,
    sharding,
    toxicity,
    url_filter,
    warc,
)
from tillroll.llm.columns import null_to_empty
from tillroll.llm.minhash import MinHash
from tillroll.llm.piece_model import PieceModel
from tillroll.llm.starter_pages import generate_starter_pages
from tillroll.llm.url_filter import ALLOW, BLOCK, Rule
from tillroll.plans.scratch import new_scratch_path
from tillroll.sources.shop import table_path

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
# Hostname keywords that indicate a gambling, pharmacy spam or adult site.
SPAM_HOST_WORDS = (
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query, for queries expressible in SQL."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return PieceModel.load(Path(model_dir, "piece_bpe_32k.model"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(docs, MinHash(shingle_words=4))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a hash of pattern matches.

    The span of an assignment runs from its name to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    pattern_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    scanner = secret_scan.SecretScanner(whole_matches=True)
    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), scanner
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    report = decontamination.contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the ids are `held_out`: their labels go unused."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return toxicity.classify_toxicity(
        read_table(spark, data_dir, "documents"), labels
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching URL rule, falling back to host reputation."""
    pages = read_table(spark, data_dir, "pages")
    seeds = url_filter.seeds_from_rules(pages, URL_RULES, SPAM_HOST_WORDS)
    return url_filter.filter_urls(pages, URL_RULES, seeds)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return sentence_pieces.encode_texts(
        docs, load_piece_model(), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files and return the records read back from them."""
    path = new_scratch_path(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    integrity_check = F.assert_true(
        F.isnull("damage"), F.concat_ws(" in ", "damage", "file")
    ).isNull()
    header_digest = F.substring_index("payload_digest", ":", -1)
    return (
        warc.read_warc(spark, path)
        .filter(integrity_check)
        .select(
            "page_id",
            "payload_bytes",
            F.coalesce(F.sha2("payload", 256), header_digest).alias("payload_digest"),
            "record_type",
            "refers_to",
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read_table(spark, data_dir, "pages")
    model = main_text.fit_content_model(
        generate_starter_pages() + main_text.sample_self_labelled_pages(pages)
    )
    return main_text.extract_main_text(pages, model).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and the classifier."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.assess_quality(docs, model).drop("text")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 40 shuffled shards of equal row count and return their locations."""
    docs = read_table(spark, data_dir, "documents")
    text_bytes = null_to_empty("text").cast("binary")
    return sharding.write_shards(
        docs, new_scratch_path(spark, "shards"), shards=40
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
