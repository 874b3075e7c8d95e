"""Personalized recommendations from an item-to-item model (Deshpande and Karypis, 2004).

The model stores each product's nearest neighbours, weighted by the probability that a basket with
the product also contains the neighbour. A candidate's score is the sum of those weights over the
customer's purchases, plus its popularity (the fraction of customers who bought it). Products that
are not neighbours of any purchase score on popularity alone, so the exact top results are always
among the neighbours and the most popular products.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import timestamp_literal
from tillroll.operators.lines import explode_known_product_ids
from tillroll.plans.ids import add_row_numbers
from tillroll.plans.pairs import SetsBySize, top_partners
from tillroll.plans.ranking import top_n_per_group
from tillroll.plans.scratch import checkpoint, materialize, materialize_with_counts
from tillroll.plans.skew import HotKeys, skew_join

# Pseudo-count of baskets without the neighbour, so a single co-occurrence cannot give weight 1.
_SHRINKAGE = 5
_RANKS_PER_ROW = 1000


def learned_recommendations(
    purchases: DataFrame, cutoff: datetime, n: int = 10, neighbours: int = 20
) -> DataFrame:
    """Recommend the top `n` unpurchased products to each customer with orders before the cutoff."""
    history = purchases.filter(F.col("order_time") < timestamp_literal(cutoff))
    purchase_counts = checkpoint(
        explode_known_product_ids(history, "user_id")
        .groupBy("user_id", "product_id")
        .count()
    )
    # Index products by popularity, so the first k indices are the k most popular products.
    popularity = purchase_counts.groupBy("product_id").agg(F.expr("count(*) AS buyers"))
    products = materialize(
        add_row_numbers(popularity, [F.desc("buyers"), "product_id"], "item")
    )
    users, user_count, _ = materialize_with_counts(
        purchase_counts.groupBy("user_id").agg(F.expr("count(*) AS owns"))
    )
    indexed = skew_join(purchase_counts, products, ["product_id"])
    user_items = materialize(indexed.select("user_id", "item", "count"))

    popular_items = _get_popular_candidates(users, n)
    hot_items = HotKeys.find(
        popular_items.union(user_items.select("user_id", "item")), ["item"]
    )
    related_items = hot_items.join(
        user_items, _compute_neighbour_weights(history, products, neighbours)
    )
    candidates = (
        related_items.selectExpr(
            "user_id", "neighbour AS item", "log1p(count) * weight AS taste"
        )
        .union(popular_items.selectExpr("*", "0D"))
        .union(user_items.selectExpr("user_id", "item", "NULL"))
        .groupBy("user_id", "item")
        .agg(F.expr("sum(taste) AS taste"), F.expr("any(taste IS NULL) AS owned"))
        .filter("NOT owned")
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(F.col("taste") + F.col("buyers") / max(user_count, 1), 9).alias(
        "score"
    )
    scored = hot_items.join(candidates, products).select("user_id", "product_id", score)
    return top_n_per_group(scored, ["user_id"], [F.desc("score"), "product_id"], n)


def _compute_neighbour_weights(
    history: DataFrame, products: DataFrame, neighbours: int
) -> DataFrame:
    """Return each `item`'s top co-occurring items with weights, breaking ties by popularity."""
    lines = skew_join(
        explode_known_product_ids(history, "order_id"), products, ["product_id"]
    )
    members = checkpoint(lines.selectExpr("order_id AS set_id", "item AS member"))
    baskets = SetsBySize.gather(members).reusable()
    nearest = top_partners(baskets, neighbours).join(
        baskets.member_counts().toDF("a", "sets"), "a"
    )
    return nearest.selectExpr(
        "a AS item", "b AS neighbour", f"shared / (sets + {_SHRINKAGE}) AS weight"
    )


def _get_popular_candidates(users: DataFrame, n: int) -> DataFrame:
    """Return enough popular items per user that `n` remain after excluding their purchases.

    Item indices are generated in chunks, so row size does not grow with a user's purchase history.
    """
    max_rank = f"owns + {n}"
    chunks = users.selectExpr(
        "*", f"explode(sequence(1, {max_rank}, {_RANKS_PER_ROW})) AS first"
    )
    items = f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, {max_rank}))) AS item"
    return chunks.selectExpr("user_id", items)
