"""Predict order cancellations so that staff can intervene early.

The features are the order's size and value, and the cancellation rates of its country and customer
during the training period, relative to their expected rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null, revenue
from tillhouse.models.learning import (
    fit_classifier,
    load_model,
    save_model,
    with_probability,
)
from tillhouse.operators import sales
from tillhouse.operators.joins import join_parents
from tillhouse.schema import CANCELLED
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.shop import Shop
from tillhouse.sources.workspace import stage

_MODEL_NAME = "cancellation"
_HISTORY_TABLES = {
    "country": "cancellations_by_country",
    "customer_id": "cancellations_by_customer",
}
# Smoothing strength: the order count at which a group's own rate and its prior have equal weight.
_COUNTRY_PRIOR, _CUSTOMER_PRIOR = 100, 25


def predict_cancellation(
    spark: SparkSession, source: str, target: str | None = None, test_days: int = 365
) -> DataFrame:
    """Train and save the model, holding out the last ``test_days`` days as a test set.

    Returns each test order with its actual outcome and predicted probability.
    """
    shop = Shop(spark, source)
    dataset = Dataset(spark, target)
    age_days = F.datediff(sales.latest_order_date(shop.orders), "order_date")
    labelled = shop.orders.join(shop.statuses, "status_id").select(
        "order_id",
        "customer_id",
        (F.col("status") == CANCELLED).alias("cancelled"),
        (age_days < test_days).alias("is_test"),
    )
    orders = stage(_enrich_orders(labelled, shop))
    train_df = orders.filter(~F.col("is_test"))
    test_df = orders.filter("is_test")

    agg_exprs = F.count("*").alias("orders"), F.count_if("cancelled").alias(
        "cancellations"
    )
    history = {
        name: train_df.groupBy(key).agg(*agg_exprs)
        for key, name in _HISTORY_TABLES.items()
    }
    dataset.replace_all(history)
    # Leave-one-out encoding avoids target leakage: future orders are not in the history either.
    features = _build_features(
        own_orders=1, own_cancellations=F.col("cancelled").cast("int")
    )
    model = fit_classifier(
        _with_cancellation_history(train_df, dataset), features, "cancelled"
    )
    save_model(dataset, _MODEL_NAME, model)
    dataset.commit()
    scored = with_probability(
        _with_cancellation_history(test_df, dataset), _build_features(), model
    )
    return scored.select("order_id", "cancelled", "probability")


def score_cancellation(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Score each order's cancellation probability with the model saved in the ``model`` dataset."""
    shop = Shop(spark, source)
    dataset = Dataset(spark, model)
    classifier = load_model(dataset, _MODEL_NAME)
    orders = _with_cancellation_history(_enrich_orders(shop.orders, shop), dataset)
    return with_probability(orders, _build_features(), classifier).select(
        "order_id", "probability"
    )


def _enrich_orders(orders: DataFrame, shop: Shop) -> DataFrame:
    baskets = shop.lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), revenue().cast("double").alias("value")
    )
    countries = shop.customers.select(
        "customer_id", F.lower(F.trim("country")).alias("country")
    )
    return join_parents(orders, countries, "customer_id", "left").join(
        baskets, "order_id", "left"
    )


def _with_cancellation_history(orders: DataFrame, dataset: Dataset) -> DataFrame:
    """Add training-period order and cancellation counts for each order's country and customer.

    ``usual_rate`` is the baseline rate across countries, weighted so large ones do not dominate.
    """
    base_orders = orders
    for key, name in _HISTORY_TABLES.items():
        history = dataset[name].toDF(key, f"{key}_orders", f"{key}_cancellations")
        orders = join_parents(orders, history, key, "left", like=base_orders)
    weight = _COUNTRY_PRIOR / (F.col("orders") + _COUNTRY_PRIOR)
    cancellations, n_orders = (
        zero_if_null(F.sum(weight * F.col(n))) for n in ("cancellations", "orders")
    )
    baseline_rate = dataset[_HISTORY_TABLES["country"]].agg(
        (cancellations + 1) / (n_orders + 2)
    )
    return orders.withColumn("usual_rate", baseline_rate.scalar())


def _build_features(
    own_orders: int = 0, own_cancellations: Column | int = 0
) -> list[Column]:
    def smoothed_rate(key: str, prior_rate: Column, prior_weight: int) -> Column:
        cancellations = zero_if_null(F.col(f"{key}_cancellations") - own_cancellations)
        n_orders = zero_if_null(F.col(f"{key}_orders") - own_orders)
        return (cancellations + prior_weight * prior_rate) / (n_orders + prior_weight)

    country_rate = smoothed_rate("country", F.col("usual_rate"), _COUNTRY_PRIOR)
    customer_rate = smoothed_rate("customer_id", country_rate, _CUSTOMER_PRIOR)
    return [
        F.log(country_rate / F.col("usual_rate")),
        F.log(customer_rate / country_rate),
        F.log1p(F.greatest("value", F.lit(0.0))),
        *(F.col("lines") >= size for size in range(1, 6)),
    ]
