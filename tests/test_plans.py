"""Tests comparing the generic plans with brute-force results on the default and hot-key paths."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df, rows, settings
from tillroll.plans import communities, pairs, similarity
from tillroll.plans.communities import louvain
from tillroll.plans.components import connected_components
from tillroll.plans.itemsets import find_frequent_itemsets
from tillroll.plans.ordered import with_running_sums, with_previous
from tillroll.plans.pairs import SetsBySize
from tillroll.plans.skew import HotKeys, size_aware_join
from tillroll.session import BROADCAST_BYTES, HOT_KEY_ROWS, PAIR_TILE_SIZE


def make_memberships_df(spark, sets):
    records = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    return make_df(spark, records, "set_id int, member int")


def make_skewed_df(spark):
    """Return 300,000 rows, a third of which have key 0."""
    return spark.range(300_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")


def max_partition_share(df, *keys):
    partition_counts = df.repartition(8, *keys).groupBy(F.spark_partition_id()).count()
    return partition_counts.selectExpr("max(count) / sum(count)").first()[0]


def test_hot_key_is_detected_and_salted(spark):
    df = make_skewed_df(spark)
    hot_keys = HotKeys.find(df, ["key"])
    assert len(hot_keys.buckets) == 1 and not HotKeys.find(df, ["id"])
    assert max_partition_share(df, "key") > 0.4
    assert max_partition_share(hot_keys.salted(df), "key", "_salt") < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, everything_hot, how):
    records = [(key, n % 4) for n in range(9) for key in ("a", "b", None)]
    left = make_df(spark, records, "key string, n int")
    lookup = make_df(
        spark, [("a", 1), ("a", 2), ("c", 3), (None, 4)], "key string, value int"
    )
    hot_keys = HotKeys.find(left, ["key"])
    assert hot_keys and rows(hot_keys.join(left, lookup, how)) == rows(
        left.join(lookup, "key", how)
    )


@pytest.fixture
def guarded_joins(monkeypatch):
    """Record the hot keys, large-side DataFrame and extra join keys of each `HotKeys.join` call."""
    calls, original_join = [], HotKeys.join

    def spy_join(hot_keys, table, lookup, how="inner", also=()):
        calls.append((hot_keys, table, also))
        return original_join(hot_keys, table, lookup, how, also)

    monkeypatch.setattr(HotKeys, "join", spy_join)
    return calls


@pytest.mark.parametrize("limit", [240, 239])
def test_hot_key_detection_runs_only_if_lookup_exceeds_broadcast_limit(
    spark, guarded_joins, limit
):
    with settings(spark, {BROADCAST_BYTES: str(limit)}):
        joined = size_aware_join(
            make_skewed_df(spark), spark.range(10).toDF("key"), ["key"]
        )
    assert joined.count() == 100_006 and bool(guarded_joins) == (limit < 240)


def test_skewed_similarity_candidate_join_is_salted(spark, guarded_joins):
    memberships = spark.range(3000).selectExpr(
        "id AS set_id", "explode(array(-2L, -1L, id)) AS member"
    )
    with settings(spark, {HOT_KEY_ROWS: "1000"}):
        similarity.find_most_similar(memberships, 0.4, 3)
    ((hot_keys, candidates, extra_keys),) = (
        call for call in guarded_joins if call[0].keys == ["b"]
    )
    assert (
        hot_keys
        and max_partition_share(hot_keys.salted(candidates), "b", *extra_keys, "_salt")
        < 0.25
    )


def test_skewed_community_join_is_salted(spark, guarded_joins):
    nodes = spark.range(6000).toDF("node")
    memberships = nodes.selectExpr(
        "node DIV 2 AS set_id", "node", "1D AS tie", "1 AS seats"
    )
    with settings(spark, {HOT_KEY_ROWS: "1000"}):
        level = communities._LevelGraph(memberships, 6000)
        labels = nodes.selectExpr("node", "if(node < 4000, 0, node) AS community")
        level._wishes(level.divided(labels), seed=1)
    ((hot_keys, candidate_moves, _),) = (
        call for call in guarded_joins if call[0].keys == ["community"]
    )
    assert max_partition_share(candidate_moves, "community") > 0.5
    assert (
        max_partition_share(hot_keys.salted(candidate_moves), "community", "_salt")
        < 0.3
    )


def test_running_sums_without_partition_key(spark):
    values = random.Random(1).sample(range(-500, 500), 300)
    df = make_df(spark, [(value,) for value in values], "value int")
    actual = with_running_sums(
        df, [F.desc("value")], {"so_far": F.col("value")}, by=None
    )
    descending = sorted(values, reverse=True)
    assert_rows_equal(actual, zip(descending, accumulate(descending)))


def test_previous_value_is_forward_filled_across_all_null_slices(spark, either_path):
    records = [("hot", seq, seq if seq in (3, 150) else None) for seq in range(200)]
    records += [(f"k{seq // 2}", seq, seq) for seq in range(20)]
    df = make_df(spark, records, "key string, turn int, value int")
    actual = with_previous(
        df, ["turn"], {"before": F.col("value")}, HotKeys.find(df, ["key"])
    )
    expected, latest = [], {}
    for key, seq, value in records:
        expected.append((key, seq, value, latest.get(key)))
        latest[key] = latest.get(key) if value is None else value
    assert_rows_equal(actual, expected)


@pytest.fixture
def mixed_sets():
    rng = random.Random(2)
    return [rng.sample(range(40), size) for size in [35, 30, 12, 9, *[1, 2, 3, 4] * 12]]


def count_subsets(sets, size):
    return Counter(
        subset for members in sets for subset in combinations(sorted(members), size)
    )


@pytest.mark.parametrize("at_least", [1, 2, 3, 4])
def test_pair_counts_are_exact_with_oversized_sets(spark, mixed_sets, at_least):
    with settings(spark, {PAIR_TILE_SIZE: "5"}):
        actual = pairs.count_pairs(
            SetsBySize.gather(make_memberships_df(spark, mixed_sets)), at_least
        )
    counts = count_subsets(mixed_sets, 2).items()
    assert_rows_equal(
        actual, [(*pair, count) for pair, count in counts if count >= at_least]
    )


@pytest.mark.parametrize("n", [1, 2, 30])
def test_top_pairs_are_not_limited_to_most_frequent_members(spark, either_path, n):
    # Fifty members of singleton sets are each more frequent than 1 and at least as frequent as 2,
    # but (1, 2) must still rank first because it wins the tie-break with (8, 9).
    singletons = [[member] for member in range(100, 150)] * 4
    sets = [*singletons, *[[8, 9]] * 3, *[[8], [9]] * 5, *[[1, 2]] * 3, [2, 3, 8, 100]]
    ranked = sorted(
        count_subsets(sets, 2).items(), key=lambda item: (-item[1], item[0])
    )
    expected = [
        (rank, *pair, count) for rank, (pair, count) in enumerate(ranked[:n], 1)
    ]
    assert_rows_equal(pairs.top_pairs(make_memberships_df(spark, sets), n), expected)


def test_top_partners_avoids_pair_explosion_for_oversized_set(spark):
    oversized_set = spark.range(100_000).selectExpr("-1 AS set_id", "int(id) AS member")
    sets = SetsBySize.gather(
        oversized_set.union(make_memberships_df(spark, [[70_000, 90_000]]))
    )
    actual = pairs.top_partners(sets, 2).cache()
    assert actual.count() == 200_000
    expected = [(0, 1, 1, 1), (0, 2, 2, 1), (70_000, 1, 90_000, 2), (70_000, 2, 0, 1)]
    assert_rows_equal(actual.filter("a IN (0, 70000)"), expected)
    actual.unpersist()


def test_finds_frequent_itemsets_of_every_size(spark, either_path):
    rng = random.Random(3)
    sets = [rng.sample(range(12), rng.randint(1, 5)) for _ in range(40)] + [
        range(20, 26)
    ] * 3
    counts = sum((count_subsets(sets, size) for size in range(2, 7)), Counter())
    expected = [
        (list(subset), support) for subset, support in counts.items() if support >= 3
    ]
    assert_rows_equal(
        find_frequent_itemsets(make_memberships_df(spark, sets), 3), expected
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_is_one_connected_component(spark, shuffled):
    chain = random.Random(4).sample(range(600), 600) if shuffled else list(range(600))
    star = [(2000, leaf) for leaf in range(1000, 1050)]
    edges = make_df(
        spark, [*zip(chain, chain[1:]), *star, (3000, 3000)], "a int, b int"
    )
    components = [chain, [2000, *range(1000, 1050)], [3000], [4000]]
    nodes = make_df(
        spark, [(node,) for component in components for node in component], "node int"
    )
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_rows_equal(connected_components(nodes, edges), expected)


def test_louvain_recovers_loosely_connected_cliques(spark, either_path):
    cliques = [range(start, start + 6) for start in range(0, 36, 6)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(clique[0], (clique[-1] + 2) % 36) for clique in cliques]
    nodes_by_community = defaultdict(set)
    for node, community in louvain(
        make_memberships_df(spark, edges).toDF("set_id", "node")
    ).collect():
        nodes_by_community[community].add(node)
    assert sorted(map(sorted, nodes_by_community.values())) == [
        list(clique) for clique in cliques
    ]


def test_modularity_from_counts_matches_explicit_edge_list(spark):
    rng = random.Random(2)
    sets = [rng.sample(range(60), size) for size in (2, 2, 3, 5, 17, 40)]
    edges = [
        (a % 3, b % 3, 1 / (len(s) - 1)) for s in sets for a in s for b in s if a != b
    ]
    total_weight = sum(map(len, sets))
    volumes = [
        sum(weight for a, _, weight in edges if a == community)
        for community in range(3)
    ]
    internal_weight = sum(weight for a, b, weight in edges if a == b)
    memberships = [
        (n, node, 1 / (len(s) - 1), 1) for n, s in enumerate(sets) for node in s
    ]
    graph = make_df(spark, memberships, "set_id int, node long, tie double, seats int")
    level = communities._LevelGraph(graph, total_weight)
    clustering = level.divided(
        spark.range(60).selectExpr("id AS node", "id % 3 AS community")
    )
    expected_fraction = sum((volume / total_weight) ** 2 for volume in volumes)
    assert clustering.modularity == pytest.approx(
        internal_weight / total_weight - expected_fraction
    )


@pytest.fixture
def overlapping_sets(monkeypatch):
    """Return noisy variants of a few base sets of varying size.

    The result includes exact duplicates and two very frequent members.
    """
    # With this threshold, about half of the members count as frequent.
    monkeypatch.setattr(similarity, "_RARE_UP_TO", 10)
    rng = random.Random(5)
    base_sets = [rng.sample(range(300), size) for size in (3, 4, 4, 6, 10, 25, 60, 150)]
    sets = []
    for base_set in base_sets * 15:
        sampled = rng.sample(base_set, round(len(base_set) * rng.uniform(0.3, 1)))
        noise = rng.sample(range(300), rng.randint(0, 1 + len(base_set) // 3))
        sets.append({*sampled, *noise, *rng.sample([-1, -2], rng.randint(1, 2))})
    return sets + sets[:8] * 3


def jaccard_pairs(sets, threshold):
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        jaccard = Fraction(len(left & right), len(left | right))
        if min(len(left), len(right)) >= 3 and jaccard >= Fraction(str(threshold)):
            yield a, b, len(left & right), float(jaccard)


@pytest.mark.parametrize("threshold", [0.3, 0.75])
def test_similar_pairs_match_brute_force(
    spark, either_path, overlapping_sets, threshold
):
    actual = similarity.find_similar_pairs(
        make_memberships_df(spark, overlapping_sets), threshold, 3
    )
    assert_rows_equal(actual, jaccard_pairs(overlapping_sets, threshold))


def test_finds_most_similar_set_for_every_set(spark, either_path, overlapping_sets):
    similarities = defaultdict(dict)
    for a, b, _, jaccard in jaccard_pairs(overlapping_sets, 0.4):
        similarities[a][b] = similarities[b][a] = jaccard
    actual = rows(
        similarity.find_most_similar(
            make_memberships_df(spark, overlapping_sets), 0.4, 3
        )
    )
    assert sorted(a for a, *_ in actual) == sorted(similarities)
    assert all(
        similarities[a][b] == jaccard == max(similarities[a].values())
        for a, b, _, jaccard in actual
    )


@pytest.mark.parametrize("common", [2, 12])
def test_many_similar_sets_avoid_all_pairs_comparison(spark, common):
    # All sets share the common members, and each has one more shared only with its duplicate.
    member_expr = (
        f"explode(array_append(sequence(-{common}L, -1L), id DIV 2)) AS member"
    )
    memberships = spark.range(40_001).selectExpr("id AS set_id", member_expr)
    actual = similarity.find_most_similar(memberships, 0.4, 3).filter("a != b")
    expected = [(1.0, 40_000), (common / (common + 2), 1)]
    assert_rows_equal(actual.groupBy("similarity").count(), expected)
