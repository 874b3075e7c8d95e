"""Detect benchmark passages in training text by winnowing, using only built-in Spark functions.

On both sides, every n-gram of `gram` words is hashed and the minimum hash of each sliding window is
kept as a fingerprint (Schleimer, Wilkerson and Aiken, 2003). Identical passages select the same
fingerprints, so joining on them finds every shared passage of `window` words. Each match is then
expanded to the surrounding candidate passages, which are compared word for word, so hash collisions
affect performance but not correctness.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import ascii_lower, null_to_empty
from tillroll.llm.joins import lookup_join
from tillroll.plans.scratch import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Windows per chunk. Texts are split into overlapping chunks to keep each window's row small.
_CHUNK_SIZE = 512


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Report the overlap of each row of `docs` (doc_id, text) with `benchmark` (item_id, text).

    A passage is `window` consecutive words of an item, or all the words of a shorter item. Case
    (A-Z) and ASCII punctuation are ignored. Returns `doc_id`, `n_words`, `n_hit` (words inside any
    passage), `passages` (the zero-based `start` and `width` of each match in words), `item_ids`
    (as sorted strings) and `contaminated`.

    Null and empty texts have no words. Rows with null or duplicate IDs are each evaluated on their
    own text. Items that share an ID count once; an item with a null ID matches but is not listed.
    Other columns are ignored. If the benchmark is empty, no rows are contaminated.
    """
    n_words = F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN)).cast("long")
    word_counts = docs.select("doc_id", _row_key(), n_words.alias("n_words"))
    overlaps = _find_overlaps(docs, benchmark, window, gram)
    return word_counts.join(materialize(overlaps), "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("passages", F.array()).alias("passages"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.isnotnull("n_hit").alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows that `contamination_report` would flag, preserving all columns."""
    contaminated_keys = _find_overlaps(docs, benchmark, window, gram).select("key")
    keyed_docs = docs.select(_row_key(), F.struct("*").alias("row"))
    return lookup_join(keyed_docs, contaminated_keys, ["key"], "left_anti").select(
        "row.*"
    )


def winnow(df: DataFrame, window_by_gram: dict[int, int]) -> DataFrame:
    """Replace `words` with one row per `fingerprint` and its zero-based `position`.

    `window_by_gram` maps an n-gram size to the passage length that must contain a fingerprint. Ties
    within a window go to the first hash. Long texts may produce a few duplicate fingerprints.

    Each window is a row rather than an array element because Spark uses codegen for row expressions
    but interprets higher-order functions. The rows are pipelined one at a time within the scan.
    """
    other_cols = [name for name in df.columns if name != "words"]
    max_window = max(window_by_gram.values())
    chunks_sql = f"""transform(sequence(0, size(hashes), {_CHUNK_SIZE}), first -> named_struct(
        'first', first, 'stretch', slice(hashes, first + 1, {_CHUNK_SIZE + max_window - 1})))"""
    windows = (
        df.selectExpr(*other_cols, "transform(words, word -> xxhash64(word)) AS hashes")
        .selectExpr(*other_cols, f"inline_outer({chunks_sql})")
        .selectExpr(
            "*",
            f"explode({_index_range_sql(f'least(size(stretch), {_CHUNK_SIZE})')}) AS at",
        )
        # Word 0 is the word immediately before the window.
        .selectExpr(
            "*",
            *(f"get(stretch, at + {n - 1}) AS word_{n}" for n in range(max_window + 1)),
        )
    )
    stack_exprs = []
    for gram, window in window_by_gram.items():
        ngram_hashes = {
            f"gram_{gram}_{n}": F.xxhash64(
                *(f"word_{n + offset}" for offset in range(gram))
            )
            for n in range(window - gram + 2)
        }
        evicted_hash, *window_hashes = map(F.col, ngram_hashes)
        min_hash = F.least(*window_hashes, window_hashes[0])
        offset = F.coalesce(
            *(F.when(h == min_hash, n) for n, h in enumerate(window_hashes))
        )
        # The fingerprint changes when the previous minimum leaves the window or a new one enters.
        is_new = (
            (F.col("at") == 0)
            | (evicted_hash <= min_hash)
            | (window_hashes[-1] == min_hash)
        )
        stack_exprs.append(F.when(F.isnotnull(f"word_{window}") & is_new, min_hash))
        stack_exprs.append(F.col("first") + F.col("at") + offset)
        windows = windows.withColumns(ngram_hashes)
    stacked = F.stack(F.lit(len(window_by_gram)), *stack_exprs).alias(
        "fingerprint", "position"
    )
    return windows.select(*other_cols, stacked).filter(F.isnotnull("fingerprint"))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    items = materialize(
        benchmark.select(F.col("item_id").cast("string"), _words())
        .withColumn("width", F.least(F.size("words"), F.lit(window)))
        .filter("width > 0")
        .withColumn("gram", F.least("width", F.lit(gram)))
    )
    texts = docs.select(_row_key(), "text")
    phrases = _extract_candidate_phrases(
        _find_candidate_passages(texts, items, window, gram), texts
    )
    matches = lookup_join(phrases, _extract_benchmark_phrases(items), ["phrase"])
    positions_sql = (
        "flatten(transform(passages, p -> sequence(p.start, p.start + p.width - 1)))"
    )
    return (
        matches.groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "width"))).alias("passages"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn(
            "n_hit", F.size(F.array_distinct(F.expr(positions_sql))).cast("long")
        )
    )


def _find_candidate_passages(
    texts: DataFrame, items: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return the `start` and `width` of each passage that contains a benchmark fingerprint."""
    # Short items need smaller n-grams or windows. There are at most `gram` such combinations.
    window_by_gram = dict(items.groupBy("gram").agg(F.min("width")).collect()) or {
        gram: window
    }
    fingerprint_dfs = [
        winnow(items.filter(F.col("gram") == gram_size), {gram_size: window_size})
        for gram_size, window_size in window_by_gram.items()
    ]
    item_fingerprints = (
        reduce(DataFrame.union, fingerprint_dfs)
        .select("fingerprint", "gram", "width")
        .distinct()
    )
    text_fingerprints = winnow(texts.select("key", _words()), window_by_gram)
    matches = lookup_join(text_fingerprints, item_fingerprints, ["fingerprint"])
    starts_sql = (
        "explode(sequence(greatest(position + gram - width, 0), position)) AS start"
    )
    return materialize(matches.selectExpr("key", starts_sql, "width").distinct())


def _extract_candidate_phrases(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    candidate_texts = lookup_join(
        texts, candidates.select("key").distinct(), ["key"], "left_semi"
    )
    spans = candidates.groupBy("key").agg(
        F.collect_list(F.struct("start", "width")).alias("spans")
    )
    phrases_sql = """inline_outer(transform(
        filter(spans, s -> s.start + s.width <= size(words)),
        s -> named_struct('start', s.start, 'width', s.width,
                          'phrase', array_join(slice(words, s.start + 1, s.width), ' '))))"""
    tokenized_df = (
        candidate_texts.dropDuplicates(["key"])
        .join(spans, "key")
        .select("key", "spans", _words())
    )
    return tokenized_df.selectExpr("key", phrases_sql)


def _extract_benchmark_phrases(items: DataFrame) -> DataFrame:
    starts_sql = _index_range_sql("size(words) - width + 1")
    phrases_sql = (
        f"transform({starts_sql}, i -> array_join(slice(words, i + 1, width), ' '))"
    )
    return items.selectExpr("item_id", f"explode({phrases_sql}) AS phrase").distinct()


def _words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(null_to_empty("text")), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _row_key() -> Column:
    """Build a join key from the ID and text hash, so duplicate texts do not form a hot key."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text")).alias(
        "key"
    )


def _index_range_sql(count_sql: str) -> str:
    return f"if({count_sql} > 0, sequence(0, {count_sql} - 1), array())"
