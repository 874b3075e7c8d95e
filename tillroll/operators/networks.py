"""Graph and similarity analyses of products (by basket or buyer) and users (by session or product)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import (
    basket_members,
    build_basket_sets,
    pairs_with_popularity,
)
from tillroll.operators.lines import explode_known_product_ids
from tillroll.plans import similarity
from tillroll.plans.communities import louvain
from tillroll.plans.components import connected_components
from tillroll.plans.ids import HashEncoder
from tillroll.plans.pagerank import pagerank
from tillroll.plans.scratch import checkpoint, materialize
from tillroll.plans.skew import skew_join


def product_groups(
    purchases: DataFrame, min_baskets: int = 2, confidence_denominator: int = 20
) -> DataFrame:
    """Return each product's connected component, labeled by its minimum product ID, and its size.

    Two products have an edge if they co-occur in at least `min_baskets` baskets and in at least
    1 / `confidence_denominator` of each product's baskets.
    """
    baskets = build_basket_sets(purchases).reusable()
    meets_confidence = F.col("shared") * confidence_denominator >= F.greatest(
        "baskets_a", "baskets_b"
    )
    edges = pairs_with_popularity(baskets, min_baskets).filter(meets_confidence)
    products = baskets.members().selectExpr("member AS node").distinct()
    return connected_components(products, edges).withColumnRenamed("node", "product_id")


def linked_accounts(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Group user accounts that are connected by shared sessions, directly or transitively.

    Null and empty IDs are treated as missing and never link accounts.
    """
    activity = events.select("session_id", "user_id").union(
        purchases.select("session_id", "user_id")
    )
    visits = checkpoint(activity.filter("user_id != ''").distinct())
    session_users = visits.filter("session_id != ''")
    # Link each user to the session's minimum user ID instead of generating all pairs.
    session_roots = session_users.groupBy("session_id").agg(
        F.expr("min(user_id) AS b"), F.expr("count(*) > 1 AS shared")
    )
    shared_session_users = skew_join(
        session_users, session_roots.filter("shared"), ["session_id"]
    )
    edges = shared_session_users.selectExpr("user_id AS a", "b")
    users = visits.selectExpr("user_id AS node").distinct()
    return connected_components(users, edges).withColumnRenamed("node", "user_id")


def product_pagerank(
    purchases: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph. Scores sum to 1."""
    return pagerank(build_basket_sets(purchases), iterations, damping).toDF(
        "product_id", "score"
    )


def product_communities(purchases: DataFrame, seed: int = 42) -> DataFrame:
    """Assign products to Louvain communities in the co-purchase graph, labeled by minimum ID.

    Edge weights are normalized so that a bulk order contributes no more to a product than a small
    order. A product that never co-occurs with another forms a singleton community.
    """
    members = basket_members(purchases)
    products = checkpoint(members.select("member").distinct())
    product_encoder = HashEncoder.fit(products, "member")
    order_encoder = HashEncoder.fit(members.select("set_id").distinct(), "set_id")
    encoded = members.select(
        order_encoder.of("set_id").alias("set_id"),
        product_encoder.of("member").alias("node"),
    )
    labels = louvain(materialize(encoded.distinct()), seed=seed)
    assignments = checkpoint(
        products.withColumn("node", product_encoder.of("member"))
        .join(labels, "node", "left")
        .selectExpr("member AS product_id", "coalesce(community, node) AS community")
    )
    communities = assignments.groupBy("community").agg(
        F.expr("min(product_id) AS community_id"), F.expr("count(*) AS community_size")
    )
    return skew_join(assignments, communities, ["community"]).drop("community")


def similar_products(
    purchases: DataFrame, threshold: float = 0.3, min_buyers: int = 3
) -> DataFrame:
    """Return all product pairs whose buyer sets have a Jaccard similarity of at least `threshold`."""
    buyers = explode_known_product_ids(purchases, "user_id").toDF("member", "set_id")
    similar_pairs = similarity.find_similar_pairs(buyers, threshold, min_buyers)
    return similar_pairs.toDF("product_a", "product_b", "shared_buyers", "similarity")


def lookalike_customers(
    purchases: DataFrame, threshold: float = 0.4, min_products: int = 3
) -> DataFrame:
    """Return each customer's nearest neighbor by product Jaccard similarity, if it meets `threshold`."""
    customer_products = explode_known_product_ids(purchases, "user_id").toDF(
        "set_id", "member"
    )
    nearest_neighbors = similarity.find_most_similar(
        customer_products, threshold, min_products
    )
    return nearest_neighbors.selectExpr(
        "a AS user_id", "b AS lookalike_id", "similarity"
    )
