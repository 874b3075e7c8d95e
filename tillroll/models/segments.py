"""Customer segmentation with k-means on standardized spending and order count.

k-means needs dozens of iterations, which is too expensive on the full dataset. MLlib therefore fits
on a fine grid of weighted cells, and the centres are then refined on all customers until they
converge. Each of these few full passes handles all values of k at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import is_finite
from tillroll.operators.lines import order_lines
from tillroll.plans.ranking import top_n_per_group
from tillroll.plans.scratch import checkpoint
from tillroll.plans.skew import size_aware_join
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.literals import create_literal_df

FEATURES = ("total_spending", "order_count")

Point = tuple[float, float]

# Grid cells are about 1.5% wide in each feature.
_CELLS_PER_LOG_UNIT = 64
# MLlib seeds per partition, so a fixed partition count keeps results reproducible on any cluster.
_GRID_PARTITIONS = 4
_MAX_ITERATIONS = 300
# Convergence tolerance for a centre, relative to both the standard deviation and its own value.
_TOLERANCE = 0.004
# Relative tolerance for floating-point differences caused by summation order.
_EPSILON = 1e-12
_MODEL_SCHEMA = (
    "means array<double>, deviations array<double>, centres array<array<double>>"
)


@dataclass(frozen=True)
class FeatureScaler:
    """Per-feature mean and population standard deviation (0 for a constant feature)."""

    means: Point
    deviations: Point

    @classmethod
    def fit(cls, features: DataFrame) -> FeatureScaler:
        """Compute each feature's mean and standard deviation over all customers."""
        moments = features.select(
            *(F.array(F.avg(n), F.stddev_pop(n)) for n in FEATURES)
        ).first()
        means = tuple(mean or 0.0 for mean, _ in moments)
        stddevs = (stddev or 0.0 for _, stddev in moments)
        return cls(
            means,
            tuple(s if s > _EPSILON * abs(m) else 0.0 for m, s in zip(means, stddevs)),
        )

    def offsets(self, origin: Point) -> list[str]:
        """Return SQL for each feature's offset from `origin`, in standard deviations."""
        return [
            f"(({name} - {coordinate!r}D) / {stddev!r}D)" if stddev else "0D"
            for name, coordinate, stddev in zip(FEATURES, origin, self.deviations)
        ]

    def restore(self, standardized: Iterable[float]) -> Point:
        """Convert a standardized point back to the original feature units."""
        return tuple(
            float(m + z * d)
            for z, m, d in zip(standardized, self.means, self.deviations)
        )


@dataclass(frozen=True)
class SegmentModel:
    """A feature scaler and cluster centres in original units, sorted by ascending spending."""

    scaling: FeatureScaler
    centres: tuple[Point, ...]

    def squared_distances(self) -> Column:
        """Return an array column of a customer's squared distance to each centre."""
        sums = (
            " + ".join(f"{d} * {d}" for d in self.scaling.offsets(c))
            for c in self.centres
        )
        return F.expr(f"CAST(array({', '.join(sums)}) AS array<double>)")

    def assign(self, features: DataFrame) -> DataFrame:
        """Add `segment`, the nearest centre's index (lowest on ties, null without centres)."""
        nearest = F.expr("int(array_position(_distances, array_min(_distances))) - 1")
        with_distances = features.withColumn("_distances", self.squared_distances())
        return with_distances.withColumn("segment", nearest).drop("_distances")

    def with_centres(self, df: DataFrame) -> DataFrame:
        """Add `center_spending` and `center_orders`, the centre of each row's `segment`."""

        def get_coordinate(axis: int) -> Column:
            values = F.lit([centre[axis] for centre in self.centres]).cast(
                "array<double>"
            )
            return F.get(values, "segment")

        return df.withColumns(
            {"center_spending": get_coordinate(0), "center_orders": get_coordinate(1)}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to `path`, unless one already exists there."""
        row = self.scaling.means, self.scaling.deviations, self.centres
        files.write_once(create_literal_df(spark, [row], _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        """Load a saved model."""
        model_df = spark.read.schema(_MODEL_SCHEMA).parquet(
            files.find_committed_folder(spark, path) or path
        )
        means, deviations, centres = model_df.first()
        return cls(
            FeatureScaler(tuple(means), tuple(deviations)), tuple(map(tuple, centres))
        )


@dataclass(frozen=True)
class Cluster:
    """Cluster statistics. `outpost` is the point farthest from the centre, or None if all are equal."""

    customers: int
    mean: Point
    squared_error: float
    outpost: Point | None


@dataclass(frozen=True)
class FitResult:
    """A model and its non-empty clusters on the training data."""

    model: SegmentModel
    clusters: tuple[Cluster, ...]

    def is_centred(self, tolerance: float) -> bool:
        """Return whether every centre has customers and is within `tolerance` of their mean."""
        means = tuple(cluster.mean for cluster in self.clusters)
        if len(means) != len(self.model.centres) or means != _sort_by_spending(means):
            return False
        return all(
            abs(actual - expected) <= tolerance * min(abs(expected), stddev)
            or not stddev
            for centre, mean in zip(self.model.centres, means)
            for actual, expected, stddev in zip(
                centre, mean, self.model.scaling.deviations
            )
        )

    def next_model(self, k: int) -> SegmentModel:
        """Return a model with its centres moved to the cluster means.

        Missing centres are seeded from the farthest points of the highest-error clusters.
        """
        clusters_by_error = sorted(
            self.clusters, key=lambda cluster: -cluster.squared_error
        )
        farthest_points = [
            cluster.outpost for cluster in clusters_by_error if cluster.outpost
        ]
        centres = [cluster.mean for cluster in self.clusters] + farthest_points
        return SegmentModel(self.model.scaling, _sort_by_spending(centres[:k]))


def standardize_features(features: DataFrame) -> DataFrame:
    """Add the z-scores `total_spending_z` and `order_count_z` (0 for a constant feature)."""
    scaling = FeatureScaler.fit(features)
    z_scores = zip(FEATURES, scaling.offsets(scaling.means))
    return features.selectExpr(
        "*", *(f"{score} AS {name}_z" for name, score in z_scores)
    )


def fit_segments(
    features: DataFrame, ks: Sequence[int], seed: int = 42
) -> dict[int, FitResult]:
    """Fit k-means to convergence for each k.

    A fit has fewer than k centres only if there are fewer than k distinct points. `features` is
    scanned once per pass, so it should be materialized.
    """
    if min(ks) < 1:
        raise ValueError("there must be at least one segment")
    scaling = FeatureScaler.fit(features)
    cells = checkpoint(_aggregate_grid_cells(features, scaling))
    cell_count = cells.count()
    if not cell_count:
        return {k: FitResult(SegmentModel(scaling, ()), ()) for k in ks}
    fit_jobs = (
        partial(_fit_initial_model, cells, scaling, min(k, cell_count), seed)
        for k in ks
    )
    return _refine_centres(
        features, dict(zip(ks, run_concurrently(features.sparkSession, fit_jobs)))
    )


def _refine_centres(
    features: DataFrame, pending: dict[int, SegmentModel]
) -> dict[int, FitResult]:
    """Run Lloyd's algorithm on all customers until the centres converge for each k."""
    converged: dict[int, FitResult] = {}
    previous_fits: dict[int, FitResult] = {}
    for _ in range(_MAX_ITERATIONS):
        for k, fit in _evaluate_models(features, pending).items():
            pending[k] = fit.next_model(k)
            if len(pending[k].centres) == len(fit.clusters):
                if fit.is_centred(_EPSILON):
                    converged[k] = fit
                elif k in previous_fits and _has_converged(fit, previous_fits[k]):
                    converged[k] = previous_fits[k]
            previous_fits[k] = fit
        pending = {k: model for k, model in pending.items() if k not in converged}
        if not pending:
            return dict(sorted(converged.items()))
    raise RuntimeError(f"k-means did not converge for k in {sorted(pending)}")


def _sort_by_spending(points: Iterable[Point]) -> tuple[Point, ...]:
    return tuple(
        sorted(points, key=lambda point: (float(f"{point[0]:.12g}"), point[1]))
    )


def _aggregate_grid_cells(features: DataFrame, scaling: FeatureScaler) -> DataFrame:
    """Compute the mean and weight of each cell of a logarithmic grid, in deterministic order.

    The number of cells is bounded by the feature ranges, regardless of the number of customers.
    """
    cell_keys = [
        F.floor(F.asinh(name) * _CELLS_PER_LOG_UNIT).alias(f"{name}_cell")
        for name in FEATURES
    ]
    mean = F.array(
        *(F.expr(f"avg({score})") for score in scaling.offsets(scaling.means))
    )
    cells = features.groupBy(*cell_keys).agg(
        array_to_vector(mean).alias("features"), F.expr("double(count(*)) AS weight")
    )
    key_names = cells.columns[: len(cell_keys)]
    return cells.repartition(_GRID_PARTITIONS, *key_names).sortWithinPartitions(
        *key_names
    )


def _fit_initial_model(
    cells: DataFrame, scaling: FeatureScaler, k: int, seed: int
) -> SegmentModel:
    if k == 1:
        return SegmentModel(scaling, (scaling.means,))
    model = KMeans(k=k, seed=seed, weightCol="weight", maxIter=300, tol=1e-9).fit(cells)
    return SegmentModel(
        scaling, _sort_by_spending(map(scaling.restore, model.clusterCenters()))
    )


def _evaluate_models(
    features: DataFrame, models: Mapping[int, SegmentModel]
) -> dict[int, FitResult]:
    """Assign all customers and compute cluster statistics for every model in a single pass."""
    model_distances = [
        F.struct(F.lit(k).alias("k"), model.squared_distances().alias("distances"))
        for k, model in models.items()
    ]

    def build_feature_array_sql(template: str) -> str:
        return f"array({', '.join(template.format(f'double({name})') for name in FEATURES)})"

    rows = (
        features.select(*FEATURES, F.inline(F.array(*model_distances)))
        .withColumn("error", F.array_min("distances"))
        .groupBy("k", F.expr("array_position(distances, error) AS position"))
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("sum(error) AS squared_error"),
            F.expr(build_feature_array_sql("avg({})")).alias("mean"),
            F.expr(build_feature_array_sql("min({})")).alias("low"),
            F.expr(build_feature_array_sql("max({})")).alias("high"),
            F.expr(build_feature_array_sql("max_by({}, error)")).alias("farthest"),
        )
        .collect()
    )
    clusters: dict[int, list[Cluster]] = {k: [] for k in models}
    for row in sorted(rows):
        clusters[row.k].append(_build_cluster(row, models[row.k].scaling))
    return {k: FitResult(models[k], tuple(clusters[k])) for k in models}


def _build_cluster(stats: Row, scaling: FeatureScaler) -> Cluster:
    ranges = list(zip(stats.low, stats.high))
    has_variance = any(
        low < high for (low, high), stddev in zip(ranges, scaling.deviations) if stddev
    )
    # Clamp the mean, since rounding error can push the average of equal values out of range.
    mean = tuple(
        min(max(value, low), high) for value, (low, high) in zip(stats.mean, ranges)
    )
    farthest_point = tuple(stats.farthest) if has_variance else None
    return Cluster(stats.customers, mean, stats.squared_error, farthest_point)


def _has_converged(fit: FitResult, previous_fit: FitResult) -> bool:
    """Return whether consecutive fits are centred and have equal cluster sizes, within tolerance."""
    if len(fit.clusters) != len(previous_fit.clusters):
        return False
    total_customers = sum(cluster.customers for cluster in fit.clusters)
    max_size_change = max(
        abs(a.customers - b.customers)
        for a, b in zip(fit.clusters, previous_fit.clusters)
    )
    both_centred = previous_fit.is_centred(_TOLERANCE) and fit.is_centred(_TOLERANCE)
    return both_centred and max_size_change <= _TOLERANCE * total_customers


def fit_segment_model(features: DataFrame, k: int = 3, seed: int = 42) -> SegmentModel:
    """Fit a segment model for a single value of k."""
    return fit_segments(features, [k], seed)[k].model


def customer_segments(features: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Assign each customer a `segment`, numbered from 0 by ascending spending."""
    features = checkpoint(features)
    return fit_segment_model(features, k, seed).assign(features)


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Compute each segment's size, average spending and average order count."""
    return segments.groupBy("segment").agg(
        F.expr("count(*) AS customers"),
        F.expr("avg(total_spending) AS avg_spending"),
        F.expr("avg(order_count) AS avg_order_count"),
    )


def segment_count_selection(
    features: DataFrame, ks: Sequence[int] = range(2, 9), seed: int = 42
) -> DataFrame:
    """Return segment centres, sizes and squared errors for each k with enough distinct points."""
    rows = [
        (
            k,
            segment,
            *fit.model.centres[segment],
            cluster.customers,
            cluster.squared_error,
        )
        for k, fit in fit_segments(
            checkpoint(features.select(*FEATURES)), ks, seed
        ).items()
        if len(fit.clusters) == k
        for segment, cluster in enumerate(fit.clusters)
    ]
    schema = """k int, segment int, center_spending double, center_orders double,
                customers bigint, squared_error double"""
    return create_literal_df(features.sparkSession, rows, schema)


def segment_top_products(
    purchases: DataFrame, segments: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` non-null products per segment by units sold.

    Only orders with a finite total are counted, matching the rows used to build the segments.
    """
    valid_purchases = purchases.filter(is_finite(F.col("total_price")))
    lines = order_lines(
        valid_purchases, ["product_id", "item_count"], "user_id"
    ).dropna()
    sales = (
        size_aware_join(lines, segments.select("user_id", "segment"), ["user_id"])
        .groupBy("segment", "product_id")
        .agg(F.expr("sum(item_count) AS total_sold"))
    )
    return top_n_per_group(sales, ["segment"], [F.desc("total_sold"), "product_id"], n)
