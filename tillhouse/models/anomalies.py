"""Rank orders by anomaly score for review.

Each feature is modelled by its empirical distribution. An order's surprisal for a feature is the
negative log of its tail probability (the fraction of orders at least as extreme), which puts
prices, quantities and dates on a common scale. The anomaly score is the sum of the surprisals; see
Li et al., "ECOD" (2022).

A frequent error would inflate its own tail probability and go undetected. The probability is
therefore capped by an exponential decay that starts at the median, with a half-life equal to the
distance from the median to the upper quartile.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.literals import array_literal
from tillhouse.functions.money import revenue
from tillhouse.functions.times import to_utc_date
from tillhouse.operators.joins import join_parents
from tillhouse.operators.ordering import number_rows
from tillhouse.sources.dataset import publish
from tillhouse.sources.shop import Shop
from tillhouse.sources.workspace import stage

# Below this many sales, a product's list price is a better baseline than the prices paid.
_MIN_SALES = 5
# Features use log-scale bins about 5 percent wide. Even the widest range of amounts spans only
# a few thousand bins, which bounds the size of the histograms collected to the driver.
_BINS_PER_LOG_UNIT = 20
# Minimum tail half-life, in bins. Orders that predate signup are common for any size of gap.
_MIN_HALF_LIFE = defaultdict(lambda: 4, before_signup=30)
_OUTPUT_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "lines_count",
    "order_total",
]


def unusual_orders(
    spark: SparkSession, source: str, target: str | None = None, rarity: float = 1e-4
) -> DataFrame:
    """Publish all orders ranked by descending anomaly ``score``, each with its main ``reason``.

    ``is_unusual`` flags orders where, for at least one feature, the estimated tail probability
    among normal orders is at most ``rarity``.
    """
    orders = stage(_build_binned_features(Shop(spark, source)))
    surprisals = _fit_surprisal_scores(
        orders, [column for column in orders.columns if column not in _OUTPUT_COLUMNS]
    )
    max_surprisal = F.greatest(*surprisals)
    # Ties go to the first feature listed, so root causes take precedence over high order value.
    reason = F.coalesce(
        *(F.when(F.col(name) == max_surprisal, name) for name in surprisals)
    )
    scored = orders.withColumns(surprisals).select(
        *_OUTPUT_COLUMNS,
        (max_surprisal >= -math.log10(rarity)).alias("is_unusual"),
        sum(map(F.col, surprisals)).alias("score"),
        reason.alias("reason"),
    )
    ranked = number_rows(scored, [F.desc("score"), "order_id"], "place")
    return publish(ranked.select("place", *scored.columns), "unusual_orders", target)


def _signed_log(value: Column | str) -> Column:
    """Apply a signed log1p transform, which is also defined for zero and negative values."""
    value = (F.col(value) if isinstance(value, str) else value).cast("double")
    return F.signum(value) * F.log1p(F.abs(value))


def _to_bin(value: Column) -> Column:
    return F.floor(value * _BINS_PER_LOG_UNIT + 0.5)


def _get_modal_price_bins(shop: Shop) -> DataFrame:
    """Return each sold product's modal price bin, or its list price bin if it has few sales."""
    price_modes = (
        shop.lines.groupBy(
            "product_id", _to_bin(_signed_log("unit_price")).alias("step")
        )
        .count()
        .groupBy("product_id")
        .agg(
            F.max(F.struct("count", "step"))["step"].alias("mode"),
            F.sum("count").alias("sales"),
        )
    )
    list_price_bin = F.when(F.col("sales") < _MIN_SALES, _to_bin(_signed_log("price")))
    return price_modes.join(shop.products, "product_id", "left").select(
        "product_id", F.coalesce(list_price_bin, "mode").alias("usual_step")
    )


def _build_binned_features(shop: Shop) -> DataFrame:
    """Return each order's features as integer bins, where higher values are more extreme."""
    markup = _to_bin(_signed_log("unit_price")) - F.col("usual_step")
    baskets = (
        join_parents(shop.lines, stage(_get_modal_price_bins(shop)), "product_id")
        .withColumn("markup", markup)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines_count"),
            revenue().alias("order_total"),
            F.max("markup").alias("dearest"),
            F.min("markup").alias("cheapest"),
            F.max("quantity").alias("most"),
            F.min("quantity").alias("fewest"),
        )
    )
    days_before_signup = F.greatest(
        F.datediff(to_utc_date("created_at"), "order_date"), F.lit(0)
    )
    features = {
        "high_price": F.col("dearest"),
        "low_price": -F.col("cheapest"),
        "high_quantity": _to_bin(_signed_log("most")),
        "low_quantity": -_to_bin(_signed_log("fewest")),
        "many_lines": _to_bin(_signed_log("lines_count")),
        "high_value": _to_bin(_signed_log("order_total")),
        "before_signup": _to_bin(_signed_log(days_before_signup)),
    }
    return (
        join_parents(shop.orders, shop.customers, "customer_id", "left")
        .join(baskets, "order_id", "left")
        .fillna(0, baskets.columns[1:])
        .select(
            *_OUTPUT_COLUMNS, *(expr.alias(name) for name, expr in features.items())
        )
    )


def _fit_surprisal_scores(orders: DataFrame, features: list[str]) -> dict[str, Column]:
    """Compute each feature's histogram and build a surprisal expression from it."""
    histograms: dict[str, dict[int, int]] = defaultdict(dict)
    counts = (
        orders.unpivot([], features, "aspect", "step").groupBy("aspect", "step").count()
    )
    for feature, bin_id, count in counts.collect():
        histograms[feature][bin_id] = count

    return {
        name: _build_surprisal_expr(name, histograms[name] or {0: 1})
        for name in features
    }


def _build_surprisal_expr(feature: str, histogram: dict[int, int]) -> Column:
    bins_desc = range(max(histogram), min(histogram) - 1, -1)
    tail_counts = list(accumulate(histogram.get(bin_id, 0) for bin_id in bins_desc))
    total = tail_counts[-1]
    median, q3 = (
        bins_desc[bisect_right(tail_counts, total / divisor)] for divisor in (2, 4)
    )
    half_life = max(q3 - median, _MIN_HALF_LIFE[feature])
    scores = [
        max(math.log10(total / count), math.log10(2) * (bin_id - median) / half_life)
        for bin_id, count in zip(bins_desc, tail_counts)
    ]
    return F.get(
        array_literal(scores, "array<double>"),
        (bins_desc[0] - F.col(feature)).cast("int"),
    )
