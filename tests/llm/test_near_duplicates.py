"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_docs_df,
    connect_duckdb,
    prose,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows_equal, make_df, rows
from tillroll.llm import near_duplicates, queries
from tillroll.llm.minhash import MinHash
from tillroll.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillroll.llm.stars import find_connected_components
from tillroll.llm.tiles import Tiling, assign_block_tiles


def shingles(text, width=5):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def components(nodes, edges):
    component_of = {node: {node} for node in nodes}
    for a, b in edges:
        if component_of[a] is not component_of[b]:
            component_of.update(
                dict.fromkeys(
                    component_of[a] | component_of[b], component_of[a] | component_of[b]
                )
            )
    return component_of


def brute_force_duplicate_groups(doc_rows):
    shingle_sets = [shingles(text) for _, text in doc_rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_of = components(range(len(shingle_sets)), edges)
    for index, (doc_id, _) in enumerate(doc_rows):
        min_id = min(
            {doc_rows[member][0] for member in component_of[index]} - {None},
            default=None,
        )
        yield doc_id, len(shingle_sets[index]), min_id, doc_id == min_id


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_edge_case_rows():
    words = [f"w{i}" for i in range(400)]
    # Adjacent texts share exactly 80 of 100 shingles, except the last pair, which shares 79 of 101.
    chain = [" ".join(words[start : start + 94]) for start in (0, 10, 20, 30, 40, 51)]
    long_text = prose("long", 60_000)
    return [
        *zip((15, 12, 14, 11, 13, 10), chain),
        *enumerate(
            [None, None, "", " \t\n", "one", "ONE ", "one two", "É", "é", "a\xa0b"], 20
        ),
        *enumerate(
            [
                long_text,
                apply_random_edits(long_text, 100, 1),
                long_text[:100_000] + prose("tail", 40_000),
            ],
            40,
        ),
        *[
            (50, prose(1)),
            (50, prose(1)),
            (50, prose(2)),
            (-7, prose(2).replace(" ", "\r\n")),
        ],
        *[
            (None, prose(1)),
            (None, prose(3)),
            (None, None),
            (60, "la " * 500),
            (61, "la " * 9),
        ],
    ]


def test_edge_case_rows_match_brute_force(spark, either_join):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, make_edge_case_rows()),
        "digest",
        "node",
        "signature",
        "kept",
    )
    assert_rows_equal(
        near_duplicate_groups(docs_df),
        brute_force_duplicate_groups(make_edge_case_rows()),
    )


def test_pruning_large_buckets_misses_no_duplicates(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCKS_WORTH_PRUNING", 1)
    base = prose("base", 120)
    passage = prose("passage", 80)
    variants = [apply_random_edits(base, seed % 5, seed) for seed in range(150)]
    variants_without_original = [
        apply_random_edits(prose("other", 150), 1 + seed % 3, seed)
        for seed in range(100)
    ]
    overlapping_texts = [
        f"{passage} {prose(seed, 4 + seed % 30)}" for seed in range(150)
    ]
    doc_rows = list(
        enumerate(
            Random(0).sample(
                variants + variants_without_original + overlapping_texts, 400
            )
        )
    )
    groups_df = near_duplicate_groups(make_docs_df(spark, doc_rows), block_size=4)
    assert_rows_equal(groups_df, brute_force_duplicate_groups(doc_rows))


def test_scales_linearly_on_near_duplicates_and_shared_passages(spark, monkeypatch):
    base = prose("base", 150)
    passage = prose("passage", 100)
    variants = [base, *(apply_random_edits(base, 2, seed) for seed in range(1500))]
    overlapping_texts = [f"{passage} {prose(seed, 20)}" for seed in range(1500)]
    row_counts = []
    original_links = near_duplicates._DuplicateSearch._links

    def links_spy(search, df):
        row_counts.append(df.count())
        return original_links(search, df)

    monkeypatch.setattr(near_duplicates._DuplicateSearch, "_links", links_spy)
    groups_df = near_duplicate_groups(
        make_docs_df(spark, enumerate(variants + overlapping_texts)), block_size=10
    )
    assert groups_df.filter("kept").count() == 1501
    assert sum(row_counts) < 20 * 3000


def test_tiles_have_bounded_size_and_cover_all_cross_group_pairs(spark):
    members = [(7, 0, node, 9, 1, 0 if node < 150 else node) for node in range(200)]
    schema = "bucket long, band int, node long, n_shingles long, load long, group long"
    members_df = make_df(spark, members, schema)
    tiles = {}
    for assignment in assign_block_tiles(
        Tiling.plan(members_df, block_load=10).members
    ).collect():
        tiles.setdefault(assignment.tile, []).append(assignment)
    candidate_pairs = {
        frozenset((left.node, right.node))
        for tile in tiles.values()
        for left in tile
        for right in tile
        if left.is_host and right.is_guest
    }
    assert all(
        frozenset((a, b)) in candidate_pairs
        for a, b in combinations(range(200), 2)
        if b >= 150
    )
    assert max(map(len, tiles.values())) <= 40


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(1, 200)
    doc_rows = [
        (5, text),
        (3, text),
        (3, text),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
    ]
    doc_rows += [
        (8, prose(2)),
        (9, None),
        (9, None),
        (None, prose(3)),
        (None, prose(3)),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, doc_rows), "digest", "leads", "component_id"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "leads"),
        [(doc_id, "leads") for doc_id in (3, 8, 9, 9, None)],
    )


def test_sample_matches_reference_sql(spark, sample):
    expected = rows(
        connect_duckdb(sample).sql(queries.equivalent_sql("duplicate_groups"))
    )
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert_rows_equal(queries.duplicate_groups(spark, sample), expected)


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash, estimates = MinHash(), []
    for seed in range(100):
        words = random_words(seed, 104)
        pair = pa.array([" ".join(words[:94]), " ".join(words[10:])])
        left, right = (
            np.frombuffer(signature, "<u2") for _, signature in minhash.sketches(pair)
        )
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) == pytest.approx((0.8 * 0.2 / 200) ** 0.5, rel=0.25)
    assert 120 < minhash.min_agreement() < 135


def test_connected_components_handle_chains_hubs_and_cycles(spark):
    rng = Random(3)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (7, 7),
        (600, 600),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)] * 2
    component_of = components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(component_of[node]))
        for node in component_of
        if node != min(component_of[node])
    ]
    assert_rows_equal(
        find_connected_components(make_df(spark, edges, "a long, b long")), expected
    )
