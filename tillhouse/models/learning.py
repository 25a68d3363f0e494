"""Shared utilities for ML jobs: binary classifier training, scoring and model persistence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.dataset import Dataset
from tillhouse.sources.files import unique_path, join_path
from tillhouse.sources.workspace import stage

BinaryClassifier = LogisticRegressionModel

# Features are log-scaled or standardized, so a resolution of 0.1 is sufficient.
_GRID_STEPS = 10


def quantize_examples(
    df: DataFrame, features: Sequence[Column], *labels: Column
) -> DataFrame:
    """Quantize the features and aggregate identical examples into one row with a ``weight``.

    Every row still contributes, but training iterates over a table that barely grows with the input.
    """
    quantized_cols = {
        f"feature_{i}": F.floor(_to_double_or_zero(feature) * _GRID_STEPS + 0.5)
        / _GRID_STEPS
        for i, feature in enumerate(features)
    }
    return (
        df.groupBy(*labels, *(col.alias(name) for name, col in quantized_cols.items()))
        .agg(F.count("*").cast("double").alias("weight"))
        .withColumn("features", array_to_vector(F.array(*quantized_cols)))
        .drop(*quantized_cols)
    )


def fit_classifier(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> BinaryClassifier:
    """Fit a logistic regression on a boolean label column.

    One all-zero example per class acts as a weak prior, which keeps the odds finite when the
    training data is empty or contains only one class.
    """
    label = F.col(label_col).cast("double").alias("label")
    classes_df = df.sparkSession.range(2, numPartitions=1).toDF(label_col)
    prior_df = quantize_examples(classes_df, [F.lit(0)] * len(features), label)
    estimator = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-5)
    return estimator.fit(stage(quantize_examples(df, features, label).union(prior_df)))


def with_probability(
    df: DataFrame, features: Sequence[Column], model: BinaryClassifier
) -> DataFrame:
    """Add the predicted ``probability``, rounded to remove noise caused by summation order.

    Coefficients are applied as native column expressions so scoring stays in whole-stage codegen.
    """
    terms = zip(
        map(_to_double_or_zero, features), model.coefficients.toArray().tolist()
    )
    log_odds = sum((value * weight for value, weight in terms), F.lit(model.intercept))
    return df.withColumn("probability", F.round(1 / (1 + F.exp(-log_odds)), 8))


def save_model(dataset: Dataset, name: str, model: BinaryClassifier) -> None:
    """Save a model to a new directory in the dataset. It takes effect on the next commit."""
    model_dir = unique_path("_models", name)
    model.save(join_path(dataset.root, model_dir))
    dataset.notes[f"{name}_model"] = model_dir


def load_model(dataset: Dataset, name: str) -> BinaryClassifier:
    """Load the current version of the named model from the dataset."""
    if f"{name}_model" not in dataset.notes:
        raise FileNotFoundError(f"{dataset.root} holds no {name} model")
    return BinaryClassifier.load(
        join_path(dataset.root, dataset.notes[f"{name}_model"])
    )


def _to_double_or_zero(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))
