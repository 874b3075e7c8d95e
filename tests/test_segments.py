"""Verify with NumPy that customer segments are a converged k-means solution."""

import numpy as np
import pytest

from tests.support import assert_rows_equal, connect_duckdb, make_df, rows
from tillroll.models import segments
from tillroll.queries import live, models
from tillroll.queries.equivalents import build_equivalent_sql

FEATURES_SCHEMA = "user_id string, total_spending double, order_count bigint"


def customers(spark, points):
    feature_rows = [
        (f"u{n}", float(spending), orders)
        for n, (spending, orders) in enumerate(points)
    ]
    return make_df(spark, feature_rows, FEATURES_SCHEMA)


def squared_distances(points, centroids, population):
    stddevs = np.std(population, axis=0)
    scale = np.divide(1, stddevs, out=np.zeros(2), where=np.ptp(population, axis=0) > 0)
    return (((np.array(points)[:, None] - np.array(centroids)[None]) * scale) ** 2).sum(
        axis=2
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_shop):
    return odd_shop if request.param == "odd" else str(data_root / "sf0.01")


@pytest.fixture
def stored(data_dir):
    """Map each user ID to its (total spending, order count) features."""
    feature_rows = rows(
        connect_duckdb(data_dir).sql(build_equivalent_sql("standardize_features"))
    )
    return {user: (spending, orders) for user, spending, orders, *_ in feature_rows}


def test_customers_are_assigned_to_nearest_centroid(spark, data_dir, stored):
    assignments = rows(models.customer_segments(spark, data_dir))
    assert [user for user, *_ in assignments] == list(stored)
    points = np.array(list(stored.values()))
    labels = np.array([row[3] for row in assignments])
    means = [points[labels == segment].mean(axis=0) for segment in range(3)]
    assert means[0][0] < means[1][0] < means[2][0]
    assert (
        np.mean(squared_distances(points, means, points).argmin(axis=1) == labels)
        >= 0.99
    )
    profiles = [(n, int((labels == n).sum()), *map(float, means[n])) for n in range(3)]
    assert_rows_equal(models.segment_profiles(spark, data_dir), profiles)


def test_kmeans_converges_for_every_k(spark, data_dir, stored):
    points = np.array(list(stored.values()))
    fits = rows(models.segment_count_selection(spark, data_dir))
    assert [row[:2] for row in fits] == [(k, n) for k in range(2, 9) for n in range(k)]
    for k in range(2, 9):
        centroids = [row[2:4] for row in fits if row[0] == k]
        assert centroids == sorted(centroids)
        distances = squared_distances(points, centroids, points)
        for _, segment, *centroid, size, squared_error in (
            row for row in fits if row[0] == k
        ):
            in_segment = distances.argmin(axis=1) == segment
            assert (size, squared_error) == (
                in_segment.sum(),
                pytest.approx(distances[in_segment, segment].sum()),
            )
            assert (
                squared_distances([points[in_segment].mean(axis=0)], [centroid], points)
                < 0.01**2
            )


def test_top_products_are_ranked_per_segment(spark, data_dir, stored):
    actual_df = models.segment_top_products(spark, data_dir)
    centroids = sorted({row[4:] for row in rows(actual_df)})
    points = list(stored.values())
    labels = squared_distances(points, centroids, points).argmin(axis=1)
    connection = connect_duckdb(data_dir)
    connection.execute(
        "CREATE TABLE placed AS SELECT unnest(?) AS user_id, unnest(?) AS segment",
        [list(stored), labels.tolist()],
    )
    expected = connection.sql("""SELECT segment,
                  row_number() OVER (PARTITION BY segment ORDER BY sum(item_count) DESC, product_id)
                      AS rank,
                  product_id, sum(item_count)::BIGINT AS sold
           FROM (SELECT *, unnest(products, recursive := true) FROM purchases)
           JOIN placed USING (user_id)
           WHERE isfinite(total_price) AND product_id IS NOT NULL AND item_count IS NOT NULL
           GROUP BY segment, product_id QUALIFY rank <= 10""")
    assert_rows_equal(
        actual_df.drop("center_spending", "center_orders"), rows(expected)
    )


def test_streamed_customers_are_scored_with_saved_model(
    spark, data_dir, stored, tmp_path
):
    actual_df = live.stream_segment_scoring(spark, data_dir, str(tmp_path))
    centroids = segments.SegmentModel.load(spark, str(tmp_path / "model")).centres
    streamed_features = connect_duckdb(data_dir).sql(
        build_equivalent_sql("stream_customer_features")
    )
    expected = []
    for user, *deltas in rows(
        streamed_features.select("user_id, total_spending, order_count")
    ):
        point = [base + delta for base, delta in zip(stored.get(user, (0, 0)), deltas)]
        segment = int(
            squared_distances([point], centroids, list(stored.values())).argmin()
        )
        expected.append((user, *point, segment, *centroids[segment]))
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        (
            [(100, 1), (110, 1), (5000, 10), (5100, 11), (2e4, 40), (21e3, 42)],
            [0, 0, 1, 1, 2, 2],
        ),
        ([(5, 1)], [0]),
        ([(0.1, 2)] * 7, [0] * 7),
        ([(9, 1), (5, 1), (9, 1)], [1, 0, 1]),
        ([(7, 30), (7, 1), (7, 2), (7, 90)], [1, 0, 0, 2]),
        ([(1000.01, 1), (1000.03, 1), (1000.02, 1)], [0, 2, 1]),
        ([(1e9, 10**6), (10, 1), (10.01, 1), (10, 1)], [2, 0, 1, 0]),
    ],
    ids=["groups", "one", "equal", "two", "constant", "one-cell", "outlier"],
)
def test_small_populations(spark, points, expected):
    segments_df = segments.customer_segments(customers(spark, points))
    assert [row[3] for row in rows(segments_df)] == expected


def test_segments_are_independent_of_input_partitioning(spark):
    rng = np.random.default_rng(1)
    features_df = customers(
        spark, zip(rng.uniform(1, 9000, 800), rng.integers(1, 40, 800).tolist())
    )
    first, second = (
        rows(segments.customer_segments(features_df.repartition(n), k=5))
        for n in (1, 7)
    )
    assert first == second


def test_segment_count_is_capped_at_distinct_points(spark):
    fits_df = segments.segment_count_selection(
        customers(spark, [(1, 1), (2, 1), (9, 4), (9, 4)])
    )
    assert {row.k for row in fits_df.collect()} == {2, 3}


def test_standardization_ignores_float_error_in_constant_feature(spark):
    features_df = customers(
        spark, [(0.1 + 0.2 + 0.3, 1), (0.3 + 0.2 + 0.1, 2), (0.6, 3)]
    )
    z_scores_df = segments.standardize_features(features_df).select(
        "total_spending_z", "order_count_z"
    )
    assert_rows_equal(z_scores_df, [(0.0, -(1.5**0.5)), (0.0, 0.0), (0.0, 1.5**0.5)])
