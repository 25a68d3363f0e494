"""Forecast daily unit demand per category to support purchasing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null
from tillhouse.operators import sales
from tillhouse.sources.shop import Shop
from tillhouse.sources.workspace import stage

# Use whole weeks so that all weekdays are weighted equally.
_YEAR, _SHARE_DAYS, _LEVEL_DAYS = 364, 182, 56
_SEASON_YEARS = 2


def forecast_category_demand(
    spark: SparkSession, source: str, horizon_days: int = 28, holdout_days: int = 28
) -> DataFrame:
    """Return forecast and actual daily units per category for ``horizon_days`` days.

    The forecast starts ``holdout_days`` days before the end of the data and uses only earlier
    orders; pass 0 to forecast future dates. Daily category sales are noisy, so the forecast is
    top-down: total demand is the recent level times a seasonal factor from the same weeks in prior
    years times a day-of-week factor. The total is then allocated by recent category share.
    """
    shop = Shop(spark, source)
    forecast_start = F.date_sub(sales.latest_order_date(shop.orders), holdout_days - 1)
    daily_sales = stage(
        sales.categorised_sales(shop)
        .groupBy("category_id", F.col("order_date").alias("sales_date"))
        .agg(F.sum("quantity").alias("units"))
        .withColumn("age", F.datediff(forecast_start, "sales_date"))
    )
    history = daily_sales.filter(F.col("age") > 0)
    shares = history.groupBy("category_id").agg(
        _sum_net_units(1, _SHARE_DAYS).alias("recent_units")
    )
    share = F.try_divide("recent_units", shares.agg(F.sum("recent_units")).scalar())
    total_forecast = F.lit(_forecast_total_units(history, horizon_days))
    return (
        shop.categories.join(shares.withColumn("share", share), "category_id", "left")
        .withColumn("first_day", forecast_start)
        .filter(F.isnotnull("first_day"))
        .select("*", F.posexplode(total_forecast).alias("ahead", "shop_units"))
        .withColumn("sales_date", F.date_add("first_day", "ahead"))
        .join(daily_sales, ["category_id", "sales_date"], "left")
        .select(
            "category_id",
            "sales_date",
            zero_if_null("units").alias("actual_units"),
            (zero_if_null("share") * F.col("shop_units")).alias("forecast_units"),
        )
    )


def _sum_net_units(
    min_age: int, max_age: int, condition: Column | bool = True
) -> Column:
    """Sum net units for rows in the inclusive age range that match ``condition``, floored at 0."""
    predicate = F.col("age").between(min_age, max_age) & condition
    return F.greatest(F.sum(F.when(predicate, F.col("units"))), F.lit(0))


def _forecast_total_units(history: DataFrame, horizon_days: int) -> list[float]:
    """Forecast the shop's total units per day. Age 1 is the day before the forecast starts."""
    seasonal_lags = [_YEAR * years for years in range(1, _SEASON_YEARS + 1)]
    dow_filters = (F.pmod(-F.col("age"), F.lit(7)) == offset for offset in range(7))
    history_days, recent_units, dow_units, baseline_units, seasonal_units = history.agg(
        zero_if_null(F.max("age")),
        _sum_net_units(1, _LEVEL_DAYS),
        F.array(*(_sum_net_units(1, _YEAR, dow_filter) for dow_filter in dow_filters)),
        F.array(*(_sum_net_units(lag + 1, lag + _LEVEL_DAYS) for lag in seasonal_lags)),
        F.array(
            *(_sum_net_units(lag - horizon_days + 1, lag) for lag in seasonal_lags)
        ),
    ).first()
    if not recent_units or not sum(dow_units):
        return [0.0] * horizon_days

    level = recent_units / min(history_days, _LEVEL_DAYS)
    n_years = sum(lag + _LEVEL_DAYS <= history_days for lag in seasonal_lags)
    # Adding the current level to both numerator and denominator shrinks the factor towards 1.
    seasonality = (sum(seasonal_units[:n_years]) / horizon_days + level) / (
        sum(baseline_units[:n_years]) / _LEVEL_DAYS + level
    )
    return [
        level * seasonality * 7 * dow_units[day % 7] / sum(dow_units)
        for day in range(horizon_days)
    ]
