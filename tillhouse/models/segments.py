"""Cluster buyers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.draws import DEFAULT_SEED
from tillhouse.models.learning import quantize_examples
from tillhouse.operators import sales
from tillhouse.session import map_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.shop import Shop
from tillhouse.sources.workspace import stage, stage_and_count

_MODEL_NAME = "segments_model"
_RFM_COLUMNS = ("recency_days", "total_orders", "total_spent")


def customer_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    segments: int = 5,
    attempts: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Segment buyers with k-means and save the centroids and scaling parameters.

    RFM metrics are log-transformed and standardized. K-means can converge to a poor local optimum,
    so the lowest-cost of ``attempts`` runs is kept. Segments are numbered by ascending spend.
    """
    shop = Shop(spark, source)
    buyers, buyer_count = stage_and_count(sales.compute_rfm_metrics(shop, shop.orders))
    if not buyer_count:
        return buyers.withColumn("segment", F.lit(0))

    means, stddevs = buyers.agg(
        F.array(*map(F.avg, _build_log_features())),
        F.array(*map(F.stddev_pop, _build_log_features())),
    ).first()
    model = {"measures": _RFM_COLUMNS, "means": means, "spreads": stddevs}
    training_df = stage(quantize_examples(buyers, _standardize_features(model)))
    estimators = [
        KMeans(
            k=segments, weightCol="weight", seed=seed + attempt, maxIter=60, tol=3e-3
        )
        for attempt in range(attempts)
    ]
    fitted_models = map_concurrently(
        spark, lambda estimator: estimator.fit(training_df), estimators
    )
    centroids = min(
        fitted_models, key=lambda fitted: fitted.summary.trainingCost
    ).clusterCenters()
    model["centres"] = sorted(
        (centroid.tolist() for centroid in centroids), key=lambda coords: coords[::-1]
    )

    dataset = Dataset(spark, target)
    dataset.notes[_MODEL_NAME] = model
    dataset.commit()
    return _with_segment(buyers, model)


def score_segments(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Assign each buyer to the nearest segment centroid stored in the dataset at ``model``."""
    shop = Shop(spark, source)
    saved_model = Dataset(spark, model).notes[_MODEL_NAME]
    return _with_segment(sales.compute_rfm_metrics(shop, shop.orders), saved_model)


def _build_log_features() -> list[Column]:
    return [
        F.log1p(F.greatest(F.col(metric).cast("double"), F.lit(0.0)))
        for metric in _RFM_COLUMNS
    ]


def _standardize_features(model: dict) -> list[Column]:
    return [
        (value - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for value, mean, stddev in zip(
            _build_log_features(), model["means"], model["spreads"]
        )
    ]


def _with_segment(buyers: DataFrame, model: dict) -> DataFrame:
    features = _standardize_features(model)
    squared_distances = F.array(
        *(
            sum((x - c) * (x - c) for x, c in zip(features, centroid))
            for centroid in model["centres"]
        )
    )
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    return buyers.withColumn("distances", squared_distances).select(
        *buyers.columns, nearest_index.cast("int").alias("segment")
    )
