"""Market basket analysis.

A basket is the set of distinct non-null product ids across all rows with the same order id, so
duplicate rows and quantities do not affect the results. Baskets of all sizes are included, and ties
are broken by the smaller id.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import timestamp_literal
from tillroll.operators.lines import order_product_ids, explode_known_product_ids
from tillroll.plans import pairs
from tillroll.plans.itemsets import find_frequent_itemsets
from tillroll.plans.pairs import SetsBySize
from tillroll.plans.ranking import top_n_per_group
from tillroll.plans.scratch import checkpoint
from tillroll.plans.skew import HotKeys, skew_join
from tillroll.session import get_shuffle_partitions


def basket_members(purchases: DataFrame) -> DataFrame:
    """Return each order line's order id as `set_id` and product id as `member`."""
    return explode_known_product_ids(purchases, "order_id").toDF("set_id", "member")


def build_basket_sets(purchases: DataFrame) -> SetsBySize:
    """Group order lines into non-empty baskets."""
    return SetsBySize.gather(basket_members(purchases))


def order_baskets(purchases: DataFrame) -> DataFrame:
    """Return the sorted `product_set` of each order with lines, even if all product ids are null."""
    products = F.sort_array(F.collect_set("product_id")).alias("product_set")
    return order_product_ids(purchases).groupBy("order_id").agg(products)


def basket_pairs(purchases: DataFrame) -> DataFrame:
    """Return one row per order and product pair, with `product_a` < `product_b`."""
    return pairs.pairs(build_basket_sets(purchases)).toDF(
        "order_id", "product_a", "product_b"
    )


def product_pair_counts(purchases: DataFrame) -> DataFrame:
    """Count the baskets that contain each product pair."""
    return pairs.count_pairs(build_basket_sets(purchases)).toDF(
        "product_a", "product_b", "pair_count"
    )


def top_product_pairs(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most frequently co-purchased product pairs with their `rank`."""
    top_pairs = pairs.top_pairs(basket_members(purchases), n)
    return top_pairs.toDF("rank", "product_a", "product_b", "pair_count")


def label_product_pairs(product_pairs: DataFrame) -> DataFrame:
    """Add `pair_label`, a display label for charts."""
    return product_pairs.withColumn(
        "pair_label", F.concat_ws(" & ", "product_a", "product_b")
    )


def also_bought(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most frequently co-purchased products for each product."""
    top_partners = pairs.top_partners(build_basket_sets(purchases), n)
    return top_partners.toDF("product_id", "rank", "partner_id", "pair_count")


def pairs_with_popularity(sets: SetsBySize, min_baskets: int) -> DataFrame:
    """Return pairs `a`, `b` in at least `min_baskets`, with `shared`, `baskets_a` and `baskets_b`."""
    pair_counts = checkpoint(pairs.count_pairs(sets, min_baskets))
    popularity = sets.member_counts()
    hot_keys = HotKeys.find(pairs.symmetrize_pairs(pair_counts), ["a"])
    with_baskets_a = hot_keys.join(pair_counts, popularity.toDF("a", "baskets_a"))
    return hot_keys.under("b").join(with_baskets_a, popularity.toDF("b", "baskets_b"))


def cross_sell_rules(purchases: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Compute support, confidence and lift in both directions for pairs meeting `min_baskets`."""
    sets = build_basket_sets(purchases).reusable()
    rules_expr = """inline(array(
        (a AS antecedent, b AS consequent, baskets_a AS given, baskets_b AS sought),
        (b AS antecedent, a AS consequent, baskets_b AS given, baskets_a AS sought)))"""
    return (
        pairs_with_popularity(sets, min_baskets)
        .selectExpr(rules_expr, "shared")
        .withColumn("baskets", sets.sizes().select(F.count("*")).scalar())
        .selectExpr(
            "antecedent",
            "consequent",
            "shared AS pair_count",
            "shared / baskets AS support",
            "shared / given AS confidence",
            "(shared / given) / (sought / baskets) AS lift",
        )
    )


def frequent_itemsets(
    purchases: DataFrame, min_baskets: int = 3, support_divisor: int = 10_000
) -> DataFrame:
    """Find all frequent itemsets of two or more products.

    An itemset must occur in at least `min_baskets` baskets and 1 / `support_divisor` of all baskets.
    """
    members = basket_members(purchases)
    basket_count = members.select("set_id").distinct().count()
    min_support = max(min_baskets, -(-basket_count // support_divisor))
    return find_frequent_itemsets(members, min_support).selectExpr(
        "array_join(members, ' & ') AS itemset",
        "size(members) AS set_size",
        "sets AS basket_count",
    )


def customer_pair_recommendations(
    purchases: DataFrame, n: int = 10, max_partners: int = 10
) -> DataFrame:
    """Recommend the unpurchased products most often bought with each customer's past purchases.

    Each purchased product adds its co-occurrence counts to the scores of its top `max_partners`
    partners. Partner lists are partitioned by customer before being exploded, so the exploded rows
    are not shuffled. Only customers too large for one task have theirs spread across the cluster.
    """
    lines = explode_known_product_ids(purchases, "user_id")
    by_product = also_bought(purchases, max_partners).groupBy("product_id")
    partner_lists = by_product.agg(
        F.expr("collect_list(struct(partner_id, pair_count)) AS partners")
    )
    purchased = skew_join(lines.distinct(), partner_lists, ["product_id"], probe=lines)
    # Each task runs the partial and final aggregation plus the sort, so halve its usual input. Small
    # inputs explode into many rows, so AQE must not coalesce these partitions by size.
    num_partitions = 2 * get_shuffle_partitions(purchases.sparkSession)
    hot_users = HotKeys.find(lines, ["user_id"])
    if not hot_users:
        return _rank_candidates_by_votes(
            purchased.repartition(num_partitions, "user_id"), n
        )
    non_skewed = purchased.filter(~hot_users.matches()).repartition(
        num_partitions, "user_id"
    )
    return _rank_candidates_by_votes(non_skewed, n).union(
        _rank_candidates_by_votes(purchased.filter(hot_users.matches()), n)
    )


def _rank_candidates_by_votes(purchased: DataFrame, n: int) -> DataFrame:
    """Return each customer's top `n` new products, given one `partners` row per purchased product."""
    # Emit each purchased product with a null count to exclude it from the candidates.
    exclusion_marker = "struct(product_id AS partner_id, bigint(NULL) AS pair_count)"
    candidates = (
        purchased.selectExpr(
            "user_id", f"inline(array_append(partners, {exclusion_marker}))"
        )
        .groupBy("user_id", F.col("partner_id").alias("product_id"))
        .agg(
            F.expr("sum(pair_count) AS score"),
            F.expr("any(pair_count IS NULL) AS owned"),
        )
        .filter("NOT owned")
        .drop("owned")
    )
    return top_n_per_group(candidates, ["user_id"], [F.desc("score"), "product_id"], n)


def also_bought_backtest(
    purchases: DataFrame, cutoff: datetime, ks: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Compute the hit rate at `k` on later baskets for partners ranked before the cutoff.

    A basket is dated by its earliest row. Each product in a multi-product test basket is one trial,
    which is a hit if the basket also contains one of that product's top `k` partners.
    """
    is_later = (F.min("order_time") >= timestamp_literal(cutoff)).alias("is_later")
    order_splits = purchases.groupBy("order_id").agg(is_later).dropna()
    order_products = purchases.selectExpr(
        "order_id", "array_compact(products.product_id) AS members"
    )
    members = checkpoint(
        skew_join(order_products, order_splits, ["order_id"])
    ).selectExpr("order_id AS set_id", "explode(members) AS member", "is_later")

    partners = pairs.top_partners(
        SetsBySize.gather(members.filter("NOT is_later")), max(ks)
    )
    test_members = checkpoint(
        members.filter("is_later").select("set_id", "member").distinct()
    )
    best_ranks = (
        skew_join(test_members.toDF("set_id", "a"), partners, ["a"])
        .join(test_members.toDF("set_id", "b"), ["set_id", "b"], "left_semi")
        .groupBy("set_id", "a")
        .agg(F.expr("min(rank) AS rank"))
    )
    trials = (
        test_members.groupBy("set_id")
        .count()
        .filter("count > 1")
        .selectExpr("nvl(sum(count), 0)")
    )
    hits = ", ".join(f"({k} AS k, count_if(rank <= {k}) AS hits)" for k in ks)
    return (
        best_ranks.selectExpr(f"inline(array({hits}))")
        .withColumn("trials", trials.scalar())
        .selectExpr("k", "trials", "hits", "try_divide(hits, trials) AS hit_rate")
    )
