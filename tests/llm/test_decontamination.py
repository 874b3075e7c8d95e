"""Test decontamination against a brute-force search of every word position."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    TABLE_SCHEMAS,
    make_docs_df,
    connect_duckdb,
    prose,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows_equal, make_df, rows
from tillroll.llm import queries
from tillroll.llm.decontamination import contamination_report, drop_contaminated, winnow


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(doc_rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in doc_rows:
        words = split(text)
        matches = {
            (start, width): item_ids_by_ngram[ngram]
            for width in set(map(len, item_ids_by_ngram))
            for start in range(len(words) - width + 1)
            if (ngram := tuple(words[start : start + width])) in item_ids_by_ngram
        }
        hit_positions = {
            pos for start, width in matches for pos in range(start, start + width)
        }
        item_ids = sorted(map(str, set().union(*matches.values()) - {None}))
        yield doc_id, len(words), len(hit_positions), sorted(matches), item_ids, bool(
            hit_positions
        )


def make_benchmark_df(spark, items):
    return make_df(spark, items, TABLE_SCHEMAS["benchmark"])


def test_edge_case_rows_match_brute_force(spark, either_join):
    words = random_words("item", 30)
    items = [
        (10, " ".join(words)),
        (9, " ".join(words[5:20])),
        (9, "Zzz-yyy"),
        (None, "Ünï xx xx"),
    ]
    items += [(1, None), (2, " ... "), (3, "solo"), (3, "solo"), (4, prose("seven", 7))]
    texts = [
        None,
        "",
        " ".join(words[:9]),
        ", ".join(words[3:13]).replace("a", "A"),
        f"{prose(1)} {' '.join(words)} {prose(2)} {'_'.join(words[:11])}",
        "ZZZ yyy; Ünï XX xx, ünï xx xx",
        "solo",
        f"{prose('seven', 6)} solos",
        f"{prose(3, 200_000)} {prose('seven', 7)}",
        *(f"{'x ' * offset}{' '.join(words[:10])}" for offset in range(500, 515)),
    ]
    doc_rows = [
        *enumerate(texts),
        (6, "solo"),
        (6, "clean"),
        (None, "solo"),
        (None, "clean"),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, doc_rows), "key", "words", "n_hit"
    )
    expected = list(brute_force_contamination(doc_rows, items))
    assert_rows_equal(
        contamination_report(docs_df, make_benchmark_df(spark, items)), expected
    )

    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, items))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "key"),
        [(row[0], "key") for row in expected if not row[-1]],
    )


@pytest.mark.parametrize("gram", [1, 5, 10])
def test_texts_with_many_hash_ties_match_brute_force(spark, gram):
    rng = Random(gram)

    def random_text(max_words):
        return " ".join(rng.choices("ab", [4, 1], k=rng.randint(8, max_words)))

    items = [(item_id, random_text(14)) for item_id in range(12)]
    doc_rows = [(doc_id, random_text(60)) for doc_id in range(150)]
    report_df = contamination_report(
        make_docs_df(spark, doc_rows), make_benchmark_df(spark, items), gram=gram
    )
    assert_rows_equal(report_df, brute_force_contamination(doc_rows, items))


def test_winnowing_has_expected_density_and_covers_every_window(spark):
    words_df = make_docs_df(spark, [(1, prose(1, 20_000))]).select(
        F.split("text", " ").alias("words")
    )
    positions = sorted({row.position for row in winnow(words_df, {5: 10}).collect()})
    assert len(positions) / 20_000 == pytest.approx(2 / 7, rel=0.05)
    assert max(b - a for a, b in zip([-1, *positions], [*positions, 19_996])) == 6


def test_empty_benchmark_reports_no_contamination(spark):
    report_df = contamination_report(
        make_docs_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert rows(report_df) == [(1, 2, 0, [], [], False)]


def test_sample_matches_reference_sql(spark, sample):
    expected = rows(
        connect_duckdb(sample).sql(queries.equivalent_sql("benchmark_overlap"))
    )
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_overlap(spark, sample), expected)
