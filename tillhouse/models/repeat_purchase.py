"""Predict which customers will order again and which are likely to churn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.learning import (
    fit_classifier,
    load_model,
    save_model,
    with_probability,
)
from tillhouse.operators import sales
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.shop import Shop

_MODEL_NAME = "repeat_purchase"
_LOOKBACK_DAYS = (90, 180, 365)


def predict_repeat_purchase(
    spark: SparkSession, source: str, target: str | None = None, horizon_days: int = 180
) -> DataFrame:
    """Train, save and backtest a model of repeat purchases within ``horizon_days``.

    The cutoff is one horizon before the latest order. Training uses a customer snapshot from one
    horizon before the cutoff, so orders after the cutoff cannot leak into the model. Returns the
    buyers as of the cutoff, with their actual outcome and predicted probability.
    """
    shop = Shop(spark, source)
    dataset = Dataset(spark, target)
    training_df = _build_buyer_snapshot(shop, 2 * horizon_days, horizon_days)
    model = fit_classifier(training_df, _build_features(), "ordered_again")
    save_model(dataset, _MODEL_NAME, model)
    dataset.commit()
    scored_df = with_probability(
        _build_buyer_snapshot(shop, horizon_days, horizon_days),
        _build_features(),
        model,
    )
    return scored_df.select("customer_id", "ordered_again", "probability")


def score_repeat_purchase(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Predict each buyer's repeat purchase probability using the model in the dataset at ``model``."""
    classifier = load_model(Dataset(spark, model), _MODEL_NAME)
    buyers = _build_buyer_snapshot(Shop(spark, source), days_ago=0, horizon_days=0)
    return with_probability(buyers, _build_features(), classifier).select(
        "customer_id", "probability"
    )


def _build_buyer_snapshot(shop: Shop, days_ago: int, horizon_days: int) -> DataFrame:
    """Aggregate each buyer's history as of ``days_ago`` and flag an order in the following horizon."""
    days_before_snapshot = (
        F.datediff(sales.latest_order_date(shop.orders), "order_date") - days_ago
    )
    order_age = F.col("age")
    past_order_age = F.when(order_age >= 0, order_age)
    return (
        shop.orders.withColumn("age", days_before_snapshot)
        .groupBy("customer_id")
        .agg(
            F.count(past_order_age).alias("orders"),
            F.min(past_order_age).alias("recency"),
            F.max(past_order_age).alias("tenure"),
            *(
                F.count_if(past_order_age < days).alias(f"orders_{days}d")
                for days in _LOOKBACK_DAYS
            ),
            F.bool_or(order_age.between(-horizon_days, -1)).alias("ordered_again"),
        )
        .filter(F.col("orders") > 0)
        .join(shop.customers.select("customer_id"), "customer_id")
    )


def _build_features() -> list[Column]:
    order_count = F.col("orders")
    recency = F.col("recency")
    tenure = F.col("tenure")
    smoothed_order_interval = (tenure - recency + _LOOKBACK_DAYS[1]) / order_count
    return [
        F.log(order_count),
        F.log1p(recency),
        F.log1p(tenure),
        F.sqrt(recency),
        F.log1p(recency / smoothed_order_interval),
        *(F.log1p(f"orders_{days}d") for days in _LOOKBACK_DAYS),
    ]
