"""Product embeddings learned from co-occurrence in contexts (sessions and baskets).

Uses iterated random projection, as in FastRP (Chen et al., 2019). Each product is initialized with a
random vector, which is repeatedly replaced by the weighted mean of its neighbours' vectors, so
products with similar neighbourhoods converge.

Within a context, each member receives the mean of the other members' vectors. For small contexts,
the weights are pre-aggregated per product pair. For large contexts, the vectors are summed once and
each member's mean is derived from that sum, which keeps the cost linear in the context size. Both
paths give the same result.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.lines import explode_known_product_ids
from tillroll.plans.ids import HashEncoder
from tillroll.plans.links import build_adjacency_lists, explode_adjacency_lists
from tillroll.plans.pairs import SetsBySize, symmetrize_pairs, pairs
from tillroll.plans.scratch import materialize
from tillroll.plans.skew import HotKeys
from tillroll.session import get_shuffle_partitions

# Self-loop weight: a product's own vector relative to all of its neighbours' combined.
_INERTIA = 0.5
# Up to this size, a member's edges to the rest of its context take fewer bytes than one vector.
_MAX_PAIRWISE_CONTEXT_SIZE = 16
# Each task holds the sums for one lane (target partition): at most this many values, or 256 MB.
_SUMS_PER_TASK = 32 << 20


def product_embeddings(
    events: DataFrame,
    purchases: DataFrame,
    dimensions: int = 32,
    iterations: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Return an L2-normalized `embedding` per product and the number of `contexts` it appears in.

    The dot product of two embeddings measures the similarity of the products.
    """
    session_products = events.select("session_id", "attributes.product_id").dropna()
    occurrences = session_products.selectExpr(
        "xxhash64('session', session_id) AS set_id", "product_id"
    )
    basket_products = explode_known_product_ids(
        purchases, F.expr("xxhash64('basket', order_id) AS set_id")
    )
    occurrences = occurrences.union(basket_products)
    products = materialize(occurrences.select("product_id").distinct())
    encoder = HashEncoder.fit(products, "product_id")
    encoded_id = encoder.of("product_id")
    contexts = SetsBySize.gather(
        occurrences.select("set_id", encoded_id.alias("member"))
    )
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    lanes = max(
        math.isqrt(parallelism), math.ceil(encoder.size * dimensions / _SUMS_PER_TASK)
    )
    graph = _TiledProductGraph(contexts, lanes, math.ceil(parallelism / lanes))

    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    random_signs = (f"signum(xxhash64(source, {seed}, '{x}')) AS {x}" for x in dim_cols)
    vectors = graph.nodes.selectExpr("*", *random_signs)
    norm_expr = f"sqrt({' + '.join(f'{x} * {x}' for x in dim_cols)})"
    # Down-weight high-degree products so that embeddings don't all drift towards them.
    scale_expr = f"try_divide(1, {norm_expr} * sqrt(degree)) AS scale"
    for _ in range(iterations):
        aggregated = graph.received(
            vectors.selectExpr("source", scale_expr, *dim_cols), dim_cols
        )
        vectors = materialize(aggregated.join(graph.nodes, "source"))
    normalized = vectors.selectExpr("*", f"{norm_expr} AS length").selectExpr(
        "source",
        "contexts",
        f"transform(array({', '.join(dim_cols)}), x -> nvl(try_divide(x, length), 0)) AS embedding",
    )
    return (
        products.withColumn("source", encoded_id)
        .join(normalized, "source")
        .drop("source")
    )


class _TiledProductGraph:
    """A product graph with 2D edge partitioning: each tile is one target lane by one source slice.

    Each task processes one tile, so a vector is shuffled at most once per lane and a partial sum
    once per slice, regardless of how many contexts a product appears in.
    """

    def __init__(self, contexts: SetsBySize, lanes: int, slices: int) -> None:
        self._lanes, self._slices = lanes, slices
        ordinary = materialize(contexts.ordinary)
        is_small = F.size("members") <= _MAX_PAIRWISE_CONTEXT_SIZE
        small_contexts = ordinary.filter(is_small)
        small_contexts = small_contexts.selectExpr(
            "try_divide(1, size(members) - 1) AS tie", "members"
        )
        large_contexts = SetsBySize(ordinary.filter(~is_small), contexts.oversized)
        hot_contexts = HotKeys.find(large_contexts.members(), ["set_id"])
        context_weights = large_contexts.sizes().selectExpr(
            "set_id", "try_divide(1, size - 1) AS tie"
        )
        memberships = materialize(
            hot_contexts.join(large_contexts.members(), context_weights)
        )

        self.nodes = materialize(
            small_contexts.selectExpr(
                "explode(members) AS source", "tie", "0D AS own_share"
            )
            .union(memberships.selectExpr("member", "tie", "nvl(tie, 0)"))
            .groupBy("source")
            .agg(
                F.expr("count(*) AS contexts"),
                F.expr("count(tie) + 1 AS degree"),
                F.expr("sum(own_share) AS own_share"),
            )
        )
        # Large-context sums include the product's own vector, so subtract it from the self-loop.
        self_loops = self.nodes.selectExpr(
            "source", "source", f"{_INERTIA} * degree - own_share"
        )
        product_pairs = pairs(
            SetsBySize(small_contexts.toDF("set_id", "members"), None)
        ).toDF("tie", "a", "b")
        product_pairs = materialize(
            product_pairs.groupBy("a", "b").agg(F.expr("sum(tie) AS weight"))
        )
        product_to_product = self._bundled(
            symmetrize_pairs(product_pairs).union(self_loops)
        )
        memberships = memberships.dropna()
        product_to_context = self._bundled(
            memberships.select("member", "set_id", "tie"), to_context=True
        )
        self._from_products = product_to_product.union(product_to_context)
        self._from_contexts = self._bundled(
            memberships.selectExpr("set_id", "member", "1D")
        )

    def received(self, vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
        """Return each product's weighted sum of incoming `vectors`, each multiplied by its `scale`."""

        def sum_by_target(adjacency_lists: DataFrame) -> DataFrame:
            sums = (F.expr(f"sum(weight * scale * {x}) AS {x}") for x in dim_cols)
            return (
                explode_adjacency_lists(adjacency_lists)
                .groupBy(F.expr("target AS source"))
                .agg(*sums)
            )

        product_messages = self._carried(self._from_products, vectors)
        context_sums = sum_by_target(product_messages.filter("to_context")).withColumn(
            "scale", F.lit(1.0)
        )
        context_messages = self._carried(self._from_contexts, context_sums)
        return sum_by_target(
            product_messages.unionByName(context_messages).filter("NOT to_context")
        )

    def _bundled(self, edges: DataFrame, to_context: bool = False) -> DataFrame:
        edges = edges.toDF("source", "target", "weight")
        hot_sources = HotKeys.find(edges, ["source"])
        num_partitions = get_shuffle_partitions(edges.sparkSession)
        adjacency_lists = materialize(
            build_adjacency_lists(edges, hot_sources, num_partitions, self._lanes)
        )
        return adjacency_lists.withColumn("to_context", F.lit(to_context))

    def _carried(self, adjacency_lists: DataFrame, vectors: DataFrame) -> DataFrame:
        """Attach source vectors to adjacency lists per tile. A join would shuffle both sides twice."""
        replicated_vectors = vectors.select(
            "source",
            F.expr(f"explode(sequence(0, {self._lanes - 1})) AS lane"),
            F.struct(*vectors.drop("source").columns).alias("vector"),
        )
        tile = F.col("lane") * self._slices + F.pmod(
            F.hash("source"), F.lit(self._slices)
        )
        vector = F.first("vector", ignorenulls=True).over(
            Window.partitionBy("source", "tile")
        )
        return (
            adjacency_lists.unionByName(replicated_vectors, allowMissingColumns=True)
            .withColumn("tile", tile)
            .repartitionById(self._lanes * self._slices, "tile")
            .withColumn("vector", vector)
            .select("to_context", "targets", "weights", "vector.*")
        )
