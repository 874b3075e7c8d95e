"""Market basket analysis: product pairs, itemsets, association rules and the co-purchase graph."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, networks
from tillroll.queries.period import HOLDOUT_START
from tillroll.sources import shop


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's distinct products as a count and a comma-separated string."""
    return baskets.order_baskets(shop.purchases(spark, data_dir)).selectExpr(
        "order_id",
        "size(product_set) AS basket_size",
        "array_join(product_set, ',') AS product_set",
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs in each order."""
    return baskets.basket_pairs(shop.purchases(spark, data_dir))


def product_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that contain each product pair."""
    return baskets.product_pair_counts(shop.purchases(spark, data_dir))


def top_product_pairs(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the `n` product pairs most often bought together."""
    return baskets.top_product_pairs(shop.purchases(spark, data_dir), n)


def bought_together_report(
    spark: SparkSession, data_dir: str, n: int = 20
) -> DataFrame:
    """Return the top `n` product pairs with chart labels."""
    return baskets.label_product_pairs(top_product_pairs(spark, data_dir, n))


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-purchased products for each product."""
    return baskets.also_bought(shop.purchases(spark, data_dir))


def also_bought_backtest(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Measure how often recommendations from orders before `cutoff` appear in later orders."""
    return baskets.also_bought_backtest(shop.purchases(spark, data_dir), cutoff)


def cross_sell_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for product pairs, with support, confidence and lift."""
    return baskets.cross_sell_rules(shop.purchases(spark, data_dir))


def customer_pair_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer that are often bought with their past purchases."""
    return baskets.customer_pair_recommendations(shop.purchases(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of any size that are frequently bought together."""
    return baskets.frequent_itemsets(shop.purchases(spark, data_dir))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of products that are regularly bought together."""
    return networks.product_groups(shop.purchases(spark, data_dir))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return networks.product_pagerank(shop.purchases(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the co-purchase graph as a proxy for product categories."""
    return networks.product_communities(shop.purchases(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought by largely the same customers."""
    return networks.similar_products(shop.purchases(spark, data_dir))
