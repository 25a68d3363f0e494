"""Evaluate models on holdout data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import corner_shop
from tests.support import (
    assert_rows,
    query_duckdb,
    collect_rows,
    source_rows,
    write_source,
)
from tillhouse.models import (
    anomalies,
    cancellation,
    demand,
    learning,
    lookalike,
    product_categories,
    recommendations,
    repeat_purchase,
    segments,
)
from tillhouse.schema import SHOP
from tillhouse.sources.dataset import Dataset


def area_under_curve(labels, scores) -> float:
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_cancellation_meets_auc_threshold_and_saved_model_reproduces_scores(
    spark, medium, target
):
    predictions_df = cancellation.predict_cancellation(spark, medium, target)
    labels_sql = """
        SELECT o.id, s.name = 'cancelled'
        FROM shop_orders o JOIN shop_order_statuses s ON status_id = s.id
        WHERE order_date > (SELECT max(order_date) - 365 FROM shop_orders)
    """
    assert_rows(
        predictions_df.drop("probability"),
        collect_rows(query_duckdb(medium, labels_sql)),
    )
    ids, labels, probabilities = zip(*collect_rows(predictions_df))
    assert area_under_curve(labels, probabilities) >= 0.6
    scored = dict(collect_rows(cancellation.score_cancellation(spark, medium, target)))
    assert [scored[order_id] for order_id in ids] == pytest.approx(probabilities)


def test_cancellation_does_not_leak_holdout_labels(
    spark, awkward, awkward_rows, tmp_path
):
    holdout_start = max(order[3] for order in awkward_rows["orders"]) - timedelta(364)
    status_map = {2: 1, 1: 2}
    relabelled_orders = [
        (
            key,
            customer,
            status_map.get(status, status) if day >= holdout_start else status,
            day,
        )
        for key, customer, status, day in awkward_rows["orders"]
    ]
    modified = write_source(tmp_path, awkward_rows | {"orders": relabelled_orders})
    before, after = (
        cancellation.predict_cancellation(spark, src) for src in (awkward, modified)
    )
    probabilities = dict(collect_rows(before.drop("cancelled")))
    assert all(0 <= probability <= 1 for probability in probabilities.values())
    assert dict(collect_rows(after.drop("cancelled"))) == pytest.approx(probabilities)


def test_repeat_purchase_meets_auc_threshold_and_is_calibrated(spark, medium, target):
    predictions_df = repeat_purchase.predict_repeat_purchase(spark, medium, target)
    labels_sql = """
        SELECT customer_id, max(order_date) > cutoff
        FROM shop_orders, (SELECT max(order_date) - 180 AS cutoff FROM shop_orders)
        WHERE customer_id IN (SELECT id FROM shop_customers)
        GROUP BY customer_id, cutoff HAVING min(order_date) <= cutoff
    """
    assert_rows(
        predictions_df.drop("probability"),
        collect_rows(query_duckdb(medium, labels_sql)),
    )
    _, labels, probabilities = zip(*collect_rows(predictions_df))
    assert area_under_curve(labels, probabilities) >= 0.8
    assert abs(np.mean(probabilities) - np.mean(labels)) <= 0.1
    assert repeat_purchase.score_repeat_purchase(spark, medium, target).count() >= len(
        labels
    )


def test_classifier_learns_rare_class_from_millions_of_duplicate_examples(spark):
    train_df = spark.range(4_000_000).selectExpr(
        "id % 2 AS risky", "id div 2 % 100 AS lot"
    )
    train_df = train_df.withColumn("lost", F.col("lot") < 2 + 6 * F.col("risky"))
    features = [F.col("risky")]
    model = learning.fit_classifier(train_df, features, "lost")
    probabilities = dict(
        collect_rows(
            learning.with_probability(spark.range(2).toDF("risky"), features, model)
        )
    )
    assert probabilities == pytest.approx({0: 0.02, 1: 0.08}, abs=0.002)


def test_cancellation_probability_defaults_to_half_without_training_data(spark, corner):
    assert {
        row[2] for row in collect_rows(cancellation.predict_cancellation(spark, corner))
    } == {0.5}


def test_segments_are_compact_and_saved_model_reproduces_them(spark, medium, target):
    actual = collect_rows(segments.customer_segments(spark, medium, target))
    points = np.log1p(np.array([row[1:4] for row in actual], dtype=float).clip(min=0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row[4] for row in actual])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()
    assert_rows(segments.score_segments(spark, medium, target), actual)


def test_fewer_buyers_than_segments(spark, corner, empty):
    assert {
        row[4] for row in collect_rows(segments.customer_segments(spark, corner))
    } == {0, 1, 2}
    assert segments.customer_segments(spark, empty).isEmpty()


def get_recommendations_and_purchases(spark, source: str):
    """Validate the recommendations and return them with the training and holdout purchases."""
    sql = """
        SELECT DISTINCT order_date > (SELECT max(order_date) - 180 FROM shop_orders),
               customer_id, product_id
        FROM shop_order_items JOIN shop_orders o ON order_id = o.id
        WHERE customer_id IN (SELECT id FROM shop_customers)
          AND product_id IN (SELECT id FROM shop_products)
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    for is_holdout, customer, product in collect_rows(query_duckdb(source, sql)):
        (holdout if is_holdout else train)[customer].add(product)
    for customer, *entry in sorted(
        collect_rows(recommendations.recommend_products(spark, source))
    ):
        recommended[customer].append(entry)

    catalogue = {row[0] for row in source_rows(source, "products")}
    assert recommended.keys() <= train.keys()
    for customer, purchased in train.items():
        ranks, products, scores = zip(*recommended[customer])
        assert ranks == tuple(range(1, min(10, len(catalogue - purchased)) + 1))
        assert len(set(products) & (catalogue - purchased)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)
        recommended[customer] = set(products)
    return recommended, train, holdout


def test_recommendations_outperform_popularity_baseline(spark, medium):
    recommended, train, holdout = get_recommendations_and_purchases(spark, medium)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, purchased in train.items():
        baseline = islice(
            (product for product in best_sellers if product not in purchased), 10
        )
        baseline_hits += len(holdout[customer].intersection(baseline))
        hits += len(holdout[customer] & recommended[customer])
    assert hits >= 1.2 * baseline_hits


def test_recommends_remaining_products_when_nearly_all_are_purchased(
    spark, awkward_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(recommendations, "_HEAD", 30)
    customer = awkward_rows["customers"][0][0]
    products = awkward_rows["products"]
    order = 10**9, customer, 1, min(order[3] for order in awkward_rows["orders"])
    items = [
        (10**9 + i, order[0], row[0], 1, row[3]) for i, row in enumerate(products[:-3])
    ]
    tables = awkward_rows | {
        "orders": [*awkward_rows["orders"], order],
        "order_items": awkward_rows["order_items"] + items,
    }
    recommended, *_ = get_recommendations_and_purchases(
        spark, write_source(tmp_path, tables)
    )
    assert recommended[customer] == {row[0] for row in products[-3:]}


def test_recommendations_distinguish_categories_at_high_cardinality(spark, tmp_path):
    """Each category has three products and three buyers, each missing a different product."""
    customer = corner_shop.TABLES["customers"][0]
    order = corner_shop.TABLES["orders"][0]
    purchases = [
        (n, n // 3 * 3 + (n + offset) % 3) for n in range(600) for offset in (1, 2)
    ]
    tables = {
        "customers": [(n, *customer[1:]) for n in range(600)],
        "products": [(n, "Lamp", n // 3, Decimal(1)) for n in range(600)],
        "orders": [(n, n, *order[2:]) for n in range(600)],
        "order_items": [
            (i, *purchase, 1, Decimal(1)) for i, purchase in enumerate(purchases)
        ],
    }
    source = write_source(tmp_path, tables)
    recommended_df = recommendations.recommend_products(
        spark, source, count=1, holdout_days=0
    )
    assert_rows(
        recommended_df.select("customer_id", "product_id"), [(n, n) for n in range(600)]
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium):
    sql = """
        SELECT category_id, order_date, sum(quantity)::BIGINT
        FROM shop_order_items
        JOIN shop_orders o ON order_id = o.id JOIN shop_products p ON product_id = p.id
        GROUP BY ALL
    """
    units = Counter(
        {
            (category, day): sold
            for category, day, sold in collect_rows(query_duckdb(medium, sql))
        }
    )
    forecasts = collect_rows(demand.forecast_category_demand(spark, medium))
    start = max(order[3] for order in source_rows(medium, "orders")) - timedelta(27)
    assert {row[:2] for row in forecasts} == {
        (category, start + timedelta(offset))
        for category, _ in source_rows(medium, "categories")
        for offset in range(28)
    }
    error = naive_error = 0
    for category, day, actual, forecast in forecasts:
        assert actual == units[category, day] and forecast >= 0
        error += abs(actual - forecast)
        naive_error += abs(
            actual - units[category, start + timedelta((day - start).days % 7 - 7)]
        )
    assert error < naive_error


def test_forecast_does_not_leak_holdout_sales(spark, awkward, awkward_rows, tmp_path):
    holdout_start = max(order[3] for order in awkward_rows["orders"]) - timedelta(27)
    holdout_ids = {
        order[0] for order in awkward_rows["orders"] if order[3] >= holdout_start
    }
    train_items = [
        item for item in awkward_rows["order_items"] if item[1] not in holdout_ids
    ]
    modified = write_source(tmp_path, awkward_rows | {"order_items": train_items})
    before, after = (
        demand.forecast_category_demand(spark, src) for src in (awkward, modified)
    )
    assert_rows(after.drop("actual_units"), collect_rows(before.drop("actual_units")))


def test_categories_are_predicted_from_product_names(spark, samples, target):
    source = str(samples / "sf0.1")
    predictions = collect_rows(
        product_categories.classify_products(spark, source, target)
    )
    assert (
        np.mean([label == pred for _, label, pred in predictions if label is not None])
        >= 0.75
    )
    scored = dict(
        collect_rows(product_categories.score_product_categories(spark, source, target))
    )
    assert all(scored[product] == pred for product, _, pred in predictions)


def test_edge_case_products_get_categories_seen_in_training(
    spark, awkward, awkward_rows
):
    categories = {row[0]: row[0] for row in awkward_rows["categories"]}
    labels = {row[0]: categories.get(row[2]) for row in awkward_rows["products"]}
    to_score = {
        key: label for key, label in labels.items() if label is None or key % 5 == 0
    }
    actual = collect_rows(product_categories.classify_products(spark, awkward))
    assert sorted(row[:2] for row in actual) == sorted(to_score.items())
    assert {row[2] for row in actual} <= {
        labels[key] for key in labels.keys() - to_score.keys()
    }


def test_orders_with_data_entry_errors_rank_as_top_anomalies(spark, medium, tmp_path):
    tables = {name: source_rows(medium, name) for name in SHOP}
    _, _, product, _, price = next(
        item for item in tables["order_items"] if item[4] > 20
    )
    bad_price_id = tables["orders"][100][0]
    bad_quantity_id = tables["orders"][200][0]
    # Inject two data entry errors: a misplaced decimal point and a repeated digit.
    tables["order_items"] += [
        (10**9, bad_price_id, product, 1, price * Decimal(1_000)),
        (10**9 + 1, bad_quantity_id, product, 2_222, price),
    ]
    ranked = sorted(
        collect_rows(anomalies.unusual_orders(spark, write_source(tmp_path, tables)))
    )
    assert [row[0] for row in ranked] == list(range(1, len(ranked) + 1))
    assert [row[-2] for row in ranked] == sorted(
        (row[-2] for row in ranked), reverse=True
    )
    assert len(ranked) == len(tables["orders"]) > 20 * sum(row[-3] for row in ranked)
    reasons = {row[1]: row[-1] for row in ranked[:100]}
    assert (reasons[bad_price_id], reasons[bad_quantity_id]) == (
        "high_price",
        "high_quantity",
    )


def test_anomaly_detection_is_robust_to_outlier_masking(spark, medium, tmp_path):
    tables = {name: source_rows(medium, name) for name in SHOP}
    items = tables["order_items"]
    order_ids = {order[0] for order in tables["orders"][::50]}
    # Inject a decimal point error (100x) into one price in each of 2% of the orders.
    bad_item_indexes = {
        item[1]: i for i, item in enumerate(items) if item[1] in order_ids
    }
    for i in bad_item_indexes.values():
        items[i] = (*items[i][:4], items[i][4] * 100)
    ranked = sorted(
        collect_rows(anomalies.unusual_orders(spark, write_source(tmp_path, tables)))
    )
    top_order_ids = {row[1] for row in ranked[: len(ranked) // 20]}
    assert len(top_order_ids & bad_item_indexes.keys()) >= 0.9 * len(bad_item_indexes)


def test_detects_anomaly_in_small_dataset(spark, tmp_path):
    items = [*corner_shop.TABLES["order_items"], (9, 4, 1, 5_000, Decimal(99_999))]
    source = write_source(tmp_path, corner_shop.TABLES | {"order_items": items})
    ranked_df = anomalies.unusual_orders(spark, source)
    assert ranked_df.count() == 7
    assert_rows(ranked_df.where("is_unusual").select("place", "order_id"), [(1, 4)])


def test_synthetic_dataset_matches_source_statistics_without_leaking_pii(
    spark, medium, target
):
    comparison = collect_rows(
        lookalike.gen_lookalike_dataset(spark, medium, target, scale=2)
    )
    assert len(comparison) == 12
    for measure, real, synthetic in comparison:
        factor = (
            2
            if measure in ("customers", "products", "orders", "buyers", "lines")
            else 1
        )
        assert synthetic == pytest.approx(factor * real, rel=0.2), measure

    real, synthetic = source_rows(medium, "customers"), collect_rows(
        Dataset(spark, target)["customers"]
    )
    assert not {row[2] for row in real} & {row[2] for row in synthetic}
    assert len({row[2] for row in synthetic}) == len(synthetic)
    rare_locations = {
        loc for loc, count in Counter(row[3:5] for row in real).items() if count < 10
    }
    assert not rare_locations & {row[3:5] for row in synthetic}


def test_synthetic_dataset_preserves_share_of_long_tail_locations(
    spark, tmp_path, target
):
    signup = corner_shop.TABLES["customers"][0][-1]
    locations = [("Tartu", "Estonia")] * 70_000 + [
        (f"Town {n}", "Peru") for n in range(10_000)
    ] * 3
    customers = [
        (n, "A", f"{n}@a.example", *loc, signup) for n, loc in enumerate(locations)
    ]
    source = write_source(
        tmp_path / "source", corner_shop.TABLES | {"customers": customers}
    )
    comparison_df = lookalike.gen_lookalike_dataset(spark, source, target, min_group=3)
    ((_, real, synthetic),) = collect_rows(
        comparison_df.where("measure = 'home_share'")
    )
    assert real == 0.7 and synthetic == pytest.approx(0.7, abs=0.01)
    assert Dataset(spark, target)["customers"].select("city").distinct().count() > 9_000
