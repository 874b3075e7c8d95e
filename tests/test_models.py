"""Tests that models outperform baselines on held-out data, with no leakage past the cutoff."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    parse_utc,
    connect_duckdb,
    event,
    order,
    purchases,
    rows,
    settings,
    stored_events,
)
from tillroll.models import anomalies, embeddings, linear, predictions, recommender
from tillroll.operators import networks
from tillroll.operators.lines import explode_known_product_ids
from tillroll.queries import baskets, customers, models
from tillroll.queries.period import FORECAST_WEEK, HOLDOUT_START, RETURN_CUTOFF
from tillroll.session import PAIR_TILE_SIZE
from tillroll.sources import shop


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def group_products_by(key, orders):
    products_by_key = defaultdict(set)
    for value, product in explode_known_product_ids(orders, key).collect():
        products_by_key[value].add(product)
    return products_by_key


def ordered_before(cutoff):
    return F.col("order_time") < cutoff


def roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels][None]).mean() + 1) / 2


def validate_recommendations(result, purchased_by_user):
    """Validate the recommendations and return each customer's set of recommended products.

    Each list must be full length, exclude past purchases and be sorted by descending score.
    """
    catalogue = set().union(*purchased_by_user.values())
    recommendations = defaultdict(list)
    for user, rank, product, score in sorted(rows(result)):
        recommendations[user].append((product, score))
        assert rank == len(recommendations[user]) and np.isfinite(score)
    assert recommendations.keys() <= purchased_by_user.keys()
    for user, purchased in purchased_by_user.items():
        scores = dict(recommendations[user])
        assert scores.keys() <= catalogue - purchased and len(scores) == min(
            10, len(catalogue - purchased)
        )
        assert list(scores.values()) == sorted(scores.values(), reverse=True)
    return {user: set(dict(ranked)) for user, ranked in recommendations.items()}


def test_recommendations_meet_popularity_baseline_with_higher_coverage(spark, sample):
    orders = shop.purchases(spark, sample)
    history = group_products_by("user_id", orders.filter(ordered_before(HOLDOUT_START)))
    holdout = group_products_by(
        "user_id", orders.filter(~ordered_before(HOLDOUT_START))
    )
    learned = validate_recommendations(
        models.learned_recommendations(spark, sample), history
    )
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        u: set(islice((p for p in ranking if p not in purchased), 10))
        for u, purchased in history.items()
    }

    def count_hits(recommendations):
        return sum(
            bool(products & holdout[user]) for user, products in recommendations.items()
        )

    assert count_hits(learned) >= count_hits(baseline) >= 50
    assert len(set().union(*learned.values())) > len(set().union(*baseline.values()))


def test_top_recommendation_scores_match_numpy_reference(spark, sample):
    history = shop.purchases(spark, sample).filter(ordered_before(HOLDOUT_START))
    line_counts = Counter(
        map(tuple, explode_known_product_ids(history, "user_id").collect())
    )
    users, products = (sorted(set(ids)) for ids in zip(*line_counts))
    user_item = np.log1p(
        [[line_counts[user, product] for product in products] for user in users]
    )
    order_baskets = group_products_by("order_id", history).values()
    basket_item = np.array(
        [[product in basket for product in products] for basket in order_baskets]
    )
    cooccurrence = basket_item.T.astype(float) @ basket_item
    buyer_counts = (user_item > 0).sum(axis=0)
    np.fill_diagonal(cooccurrence, 0)
    for row in cooccurrence:
        row[np.lexsort((-buyer_counts, -row))[20:]] = 0
    scores = user_item @ (
        cooccurrence / (basket_item.sum(axis=0)[:, None] + 5)
    ) + buyer_counts / len(users)
    top_scores = -np.sort(-np.where(user_item > 0, 0, scores))[:, :10]
    actual = sorted(rows(models.learned_recommendations(spark, sample)))
    assert [score for *_, score in actual] == pytest.approx(
        top_scores.ravel(), abs=1e-8
    )


def test_recommendations_on_edge_cases_ignore_holdout_orders(
    spark, odd_shop, either_path
):
    orders = shop.purchases(spark, odd_shop)
    history = orders.filter(ordered_before(HOLDOUT_START))
    result = recommender.learned_recommendations(orders, HOLDOUT_START)
    validate_recommendations(result, group_products_by("user_id", history))
    assert_rows_equal(
        result, rows(recommender.learned_recommendations(history, HOLDOUT_START))
    )


def test_recommends_the_only_unpurchased_product(spark):
    orders = purchases(spark, order("1", "abc", "all"), order("2", "ab", "most"))
    result = recommender.learned_recommendations(orders, HOLDOUT_START)
    assert rows(result.drop("score")) == [("most", 1, "c")]


def test_session_propensity_outperforms_basket_additions_baseline(spark, sample):
    result = models.session_purchase_propensity(spark, sample)
    ground_truth = rows(
        connect_duckdb(sample).sql("""SELECT session_id, count(*) AS events,
                      session_id IN (SELECT session_id FROM purchases) AS bought,
                      count(*) FILTER (WHERE event_name = 'AddedBasket') AS adds
               FROM user_events WHERE session_id IS NOT NULL GROUP BY session_id
               HAVING min(TRY_CAST(event_time AS TIMESTAMPTZ)) >= '2025-06-16'""")
    )
    predicted = rows(result)
    assert [row[:3] for row in predicted] == [row[:3] for row in ground_truth]
    _, _, bought, probability = map(np.array, zip(*predicted))
    assert roc_auc(probability, bought) >= roc_auc([r[3] for r in ground_truth], bought)
    assert np.mean((probability - bought) ** 2) < np.var(bought)


def test_session_propensity_has_no_label_leakage(spark, sample):
    events = shop.user_events(spark, sample)
    orders = shop.purchases(spark, sample)
    result = predictions.session_purchase_propensity(events, orders, HOLDOUT_START)
    non_holdout_orders = orders.join(result, "session_id", "left_anti")
    without_holdout = predictions.session_purchase_propensity(
        events, non_holdout_orders, HOLDOUT_START
    )
    assert_rows_equal(without_holdout.drop("bought"), rows(result.drop("bought")))


def test_repeat_buyer_prediction_outperforms_order_count_baseline(spark, sample):
    predicted = rows(models.repeat_buyer_prediction(spark, sample))
    ground_truth = connect_duckdb(sample).sql(
        """SELECT user_id, count(*) FILTER (WHERE order_time < '2025-06-02') AS past,
                  bool_or(order_time >= '2025-06-02' AND order_time < '2025-06-30') AS back
           FROM purchases GROUP BY user_id HAVING past > 0"""
    )
    assert [row[:3] for row in predicted] == rows(ground_truth)
    _, past_orders, repurchased, probability = zip(*predicted)
    assert roc_auc(probability, repurchased) >= roc_auc(past_orders, repurchased)

    history = shop.purchases(spark, sample).filter(ordered_before(RETURN_CUTOFF))
    without_holdout = predictions.repeat_buyer_prediction(history, RETURN_CUTOFF)
    assert_rows_equal(
        without_holdout.select("user_id", "probability"),
        [(row[0], row[3]) for row in predicted],
    )


def test_demand_forecast_outperforms_last_week_baseline(spark, sample):
    predicted = rows(models.product_demand_forecast(spark, sample))
    ground_truth = connect_duckdb(sample).sql("""SELECT product_id,
                  sum(if(week = '2025-06-16', item_count, 0))::BIGINT AS last_week,
                  sum(if(week = '2025-06-23', item_count, 0))::BIGINT AS actual
           FROM (SELECT date_trunc('week', order_time) AS week, unnest(products, recursive := true)
                 FROM purchases)
           WHERE product_id IS NOT NULL AND item_count > 0 AND week >= '2025-04-07'
           GROUP BY product_id HAVING min(week) < '2025-06-23'""")
    assert [row[:3] for row in predicted] == rows(ground_truth)
    last_week, actual, forecast = np.log1p([row[1:] for row in predicted]).T
    assert np.mean((forecast - actual) ** 2) < 0.8 * np.mean((last_week - actual) ** 2)

    history = shop.purchases(spark, sample).filter(
        ordered_before(parse_utc("2025-06-23"))
    )
    without_holdout = predictions.product_demand_forecast(history, FORECAST_WEEK)
    assert_rows_equal(
        without_holdout.select("product_id", "forecast_units"),
        [(r[0], r[3]) for r in predicted],
    )


@pytest.mark.parametrize(
    ("query", "highest"),
    [
        (models.session_purchase_propensity, 1),
        (models.repeat_buyer_prediction, 1),
        (models.product_demand_forecast, 1e12),
    ],
)
def test_predictions_on_edge_cases_stay_in_range(spark, odd_shop, query, highest):
    predicted = [row[-1] for row in rows(query(spark, odd_shop))]
    assert predicted and all(0 <= value <= highest for value in predicted)


def test_linear_model_fits_small_scale_feature(spark):
    training = spark.range(10_000).selectExpr("id / 1e6 AS x", "id / 1e3 AS y")
    error = linear.predicted_value(training, ["x"], "y") - F.col("y")
    assert training.select(F.max(F.abs(error))).first()[0] < 0.05


def test_predictions_fall_back_without_training_data(spark):
    events = stored_events(spark, event(1, time=HOLDOUT_START))
    orders = purchases(spark, order("o", "a", time=parse_utc("2025-06-01")))
    propensity = predictions.session_purchase_propensity(events, orders, HOLDOUT_START)
    assert rows(propensity) == [("s", 1, True, 0.5)]
    repeat_buyers = predictions.repeat_buyer_prediction(orders, RETURN_CUTOFF)
    assert rows(repeat_buyers) == [("u", 1, False, 0.5)]
    forecast = predictions.product_demand_forecast(orders, date(2025, 6, 2), weeks=2)
    assert_rows_equal(forecast, [("a", 1, 0, 2**0.5 - 1)])


@pytest.mark.parametrize(
    "shapes",
    [
        [(5, 1)],
        [(5, 1), (7, 1), (9, 1)],
        [(0.1, 1), (0.1, 2), (0.1, 3)],
        [(2, 1), (3, 2), (4, 3)],
    ],
    ids=["one-order", "equal-lines", "equal-totals", "on-a-line"],
)
def test_no_anomalies_are_flagged_when_covariance_is_singular(spark, shapes):
    orders = purchases(
        spark,
        *(order("o", "p" * line_count, total=total) for total, line_count in shapes),
    )
    scores = anomalies.unusual_order_scores(orders).select("score", "unusual")
    assert rows(scores) == [(None, False)] * len(shapes)


def test_embedding_nearest_neighbours_predict_holdout_baskets(spark, sample):
    orders = shop.purchases(spark, sample)
    training_events = shop.user_events(spark, sample).filter(
        "event_time < '2025-06-15'"
    )
    embeddings_df = embeddings.product_embeddings(
        training_events, orders.filter(ordered_before(HOLDOUT_START))
    )
    products, context_counts, vectors = map(np.array, zip(*rows(embeddings_df)))
    similarity = vectors @ vectors.T - 9 * np.eye(len(products))
    neighbours = dict(zip(products, map(set, products[np.argsort(-similarity)[:, :3]])))
    popular = set(products[np.argsort(-context_counts)[:3]])
    holdout = group_products_by(
        "order_id", orders.filter(~ordered_before(HOLDOUT_START))
    ).values()
    trials = [
        (item, basket - {item})
        for basket in holdout
        if len(basket) > 1
        for item in basket
    ]
    hits = sum(
        bool(neighbours.get(product, set()) & targets) for product, targets in trials
    )
    assert hits > 0.4 * len(trials) and hits > sum(
        bool(popular & targets) for _, targets in trials
    )


def test_embedding_update_matches_reference_for_all_context_sizes(spark):
    contexts = [range(2), range(1, 17), range(10, 27), range(5, 60), [60]]
    orders = purchases(
        spark, *(order(str(c), [f"{p:02d}" for p in c]) for c in contexts)
    )

    def compute_vectors(iterations):
        embeddings_df = embeddings.product_embeddings(
            stored_events(spark), orders, 8, iterations
        )
        return np.array([vector for *_, vector in rows(embeddings_df)])

    adjacency = np.zeros((61, 61))
    for context in contexts[:-1]:
        adjacency[np.ix_(context, context)] += 1 / (len(context) - 1)
    np.fill_diagonal(adjacency, 0)
    degrees = adjacency.sum(axis=1) + 1
    propagated = (adjacency + np.diag(degrees / 2)) @ (
        compute_vectors(0) / np.sqrt(degrees)[:, None]
    )
    assert compute_vectors(1) == pytest.approx(
        propagated / np.linalg.norm(propagated, axis=1, keepdims=True)
    )


def test_communities_are_unaffected_by_duplicate_rows_and_tile_size(spark):
    orders = [
        order("1", "abcd"),
        order("2", "abc"),
        order("3", "defg"),
        order("4", "efg"),
    ]
    expected = rows(networks.product_communities(purchases(spark, *orders)))
    with settings(spark, {PAIR_TILE_SIZE: "3"}):
        with_duplicates = purchases(spark, *orders, *orders[:1] * 250)
        assert rows(networks.product_communities(with_duplicates)) == expected


def test_every_product_in_edge_case_data_gets_a_unit_vector(
    spark, odd_shop, either_path
):
    expected_products = connect_duckdb(odd_shop).sql(
        """SELECT attributes.product_id AS p FROM user_events WHERE session_id IS NOT NULL
           UNION SELECT unnest(products).product_id FROM purchases"""
    )
    products, _, vectors = zip(*rows(models.product_embeddings(spark, odd_shop)))
    assert [(product,) for product in products] == rows(
        expected_products.filter("p IS NOT NULL")
    )
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)


def test_communities_cover_all_products_with_high_modularity(spark, sample):
    order_baskets = group_products_by(
        "order_id", shop.purchases(spark, sample)
    ).values()
    actual = rows(baskets.product_communities(spark, sample))
    labels = {product: community for product, community, _ in actual}
    sizes = Counter(labels.values())
    assert len(actual) == len(labels) and labels.keys() == set().union(*order_baskets)
    assert all(
        labels[label] == label <= product and sizes[label] == n
        for product, label, n in actual
    )
    edges = [
        (labels[a], labels[b])
        for basket in order_baskets
        for a, b in combinations(basket, 2)
    ]
    volumes = Counter(endpoint for edge in edges for endpoint in edge)
    expected_fraction = sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )
    assert np.mean([a == b for a, b in edges]) - expected_fraction > 0.4


@pytest.mark.parametrize("source", ["sample", "odd_shop"])
def test_lookalikes_are_the_most_similar_customers(spark, request, source):
    data_dir = request.getfixturevalue(source)
    purchased = group_products_by("user_id", shop.purchases(spark, data_dir))
    similarities = defaultdict(dict)
    for a, b in combinations(
        [user for user in purchased if len(purchased[user]) >= 3], 2
    ):
        if (
            jaccard := len(purchased[a] & purchased[b])
            / len(purchased[a] | purchased[b])
        ) >= 0.4:
            similarities[a][b] = similarities[b][a] = jaccard
    actual = rows(customers.lookalike_customers(spark, data_dir))
    assert similarities and sorted(user for user, _, _ in actual) == sorted(
        similarities
    )
    assert all(
        similarities[a][b] == jaccard == max(similarities[a].values())
        for a, b, jaccard in actual
    )
