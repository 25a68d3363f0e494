"""Predict a product's category from its name and price, to impute missing categories.

The model is multinomial naive Bayes over name tokens and a price band. It is fitted from token
counts and stored as a table, so the vocabulary size needs no limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.constraints import mark_matches
from tillhouse.operators.joins import join_parents
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.shop import Shop
from tillhouse.sources.workspace import stage

_MODEL_NAME = "category_clues"
_SMOOTHING = 0.3
# Token added to every product; its weights encode the class priors.
_PRIOR_TOKEN = "#product"


def classify_products(
    spark: SparkSession, source: str, target: str | None = None, holdout_every: int = 5
) -> DataFrame:
    """Train and save the category model, then classify the products excluded from training.

    These are products with a missing category, plus an evaluation holdout of products whose ID is
    a multiple of ``holdout_every``. Holdout rows also include their ``known_category_id``.
    """
    shop = Shop(spark, source)
    dataset = Dataset(spark, target)
    products = mark_matches(
        shop.products, "category_id", shop["categories"].select("id"), "known"
    )
    is_training = F.col("known") & (F.col("product_id") % holdout_every != 0)
    dataset.replace(_MODEL_NAME, _fit_naive_bayes(products.filter(is_training)))
    dataset.commit()
    known_category = F.when(F.col("known"), F.col("category_id"))
    scoring_df = products.filter(~is_training).withColumn(
        "known_category_id", known_category
    )
    return _predict(
        scoring_df, dataset[_MODEL_NAME], ["product_id", "known_category_id"]
    )


def score_product_categories(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Predict every product's category using the model stored in the dataset at ``model``."""
    return _predict(
        Shop(spark, source).products, Dataset(spark, model)[_MODEL_NAME], ["product_id"]
    )


def _extract_tokens(products: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    name_tokens = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    price_band = F.floor(
        F.log2(F.greatest(F.col("price").cast("double"), F.lit(0.0)) + 1)
    )
    extra_tokens = F.array(
        F.concat(F.lit("#price "), price_band.cast("string")), F.lit(_PRIOR_TOKEN)
    )
    return products.select(
        *passthrough_cols,
        F.explode(F.array_union(name_tokens, extra_tokens)).alias("clue"),
    )


def _fit_naive_bayes(products: DataFrame) -> DataFrame:
    """Compute each token's ``weights``: its log probability per observed category, scaled by 1e6.

    Integer sums are order-independent, so identical products always get the same prediction.
    """
    token_counts = stage(
        _extract_tokens(products, ["category_id"])
        .groupBy("clue", "category_id")
        .count()
    )
    is_prior = F.col("clue") == _PRIOR_TOKEN
    category_totals = (
        token_counts.filter(~is_prior)
        .groupBy("category_id")
        .agg(F.sum("count").alias("n"))
    )
    # Both collected arrays are bounded by the size of the category lookup table.
    token_stats = (
        token_counts.groupBy("clue")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("category_id", "count"))).alias(
                "seen"
            )
        )
        .withColumn(
            "categories", category_totals.agg(F.collect_list(F.struct("*"))).scalar()
        )
        .withColumn("vocabulary", token_counts.agg(F.count_distinct("clue")).scalar())
    )

    def compute_weight(category):
        count = F.coalesce(F.try_element_at("seen", category["category_id"]), F.lit(0))
        likelihood = (count + _SMOOTHING) / (
            category["n"] + _SMOOTHING * F.col("vocabulary")
        )
        scaled_log_prob = F.floor(
            1e6 * F.log(F.when(is_prior, count).otherwise(likelihood))
        )
        return F.struct(
            category["category_id"].alias("candidate"), scaled_log_prob.alias("weight")
        )

    return token_stats.select(
        "clue", F.transform("categories", compute_weight).alias("weights")
    )


def _predict(products: DataFrame, model: DataFrame, key_cols: list[str]) -> DataFrame:
    sort_key = F.struct(-F.col("weight"), "candidate")
    return (
        join_parents(_extract_tokens(products, key_cols), model, "clue")
        .select(*key_cols, F.inline("weights"))
        .groupBy(*key_cols, "candidate")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(key_cols)
        .agg(F.min_by("candidate", sort_key).alias("predicted_category_id"))
    )
