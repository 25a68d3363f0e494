"""Generate reproducible synthetic shop data. A given seed produces the same rows on any cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import invented
from tillhouse.functions.draws import DEFAULT_SEED
from tillhouse.operators import synthetic
from tillhouse.operators.constraints import require_no_orphans
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.statistics import estimated_statistics
from tillhouse.schema import SHOP, STATUSES
from tillhouse.session import Stopwatch, run_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.layout import organise
from tillhouse.sources.shop import Shop


def rebuild_dataset(
    spark: SparkSession,
    source: str | None = None,
    target: str | None = None,
    customers: int = 150_000,
    products: int = 8_000,
    orders: int = 700_000,
    min_lines: int = invented.LINES_PER_ORDER[0],
    max_lines: int = invented.LINES_PER_ORDER[1],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace the dataset at ``target`` with synthetic shop data of the given size.

    Category names come from ``source`` if given, or from the twelve defaults. Tables are written
    in dependency order, then optimized for lookups, validated and profiled. Any orphan row fails
    the job, and the existing dataset is replaced only after every step succeeds. Per-table row
    counts and durations are logged and stored in the ``load`` metadata entry, and phase durations
    in ``seconds``. Returns each stored table's row count and id range.
    """
    stopwatch = Stopwatch()
    dataset = Dataset.replacing(spark, target)
    categories = _read_category_names(spark, source)
    lines = synthetic.order_items_without_shuffle(
        spark, orders, products, (min_lines, max_lines), seed
    )
    tables = {
        "categories": synthetic.build_lookup_table(spark, categories),
        "order_statuses": synthetic.build_lookup_table(spark, STATUSES),
        "customers": synthetic.customers(spark, customers, seed),
        "products": synthetic.products(
            spark, range(1, len(categories) + 1), products, seed
        ),
        "orders": synthetic.orders(spark, range(1, customers + 1), orders, seed),
        "order_items": lines,
    }
    dataset.load(tables)
    stopwatch.finished("load")
    dataset.notes["load"] = {
        name: {"rows": table.written_rows, "seconds": round(table.seconds, 2)}
        for name, table in dataset.tables.items()
    }

    loaded_tables = {name: dataset[name] for name in SHOP}
    statistics = union_with_label(
        {name: estimated_statistics(df) for name, df in loaded_tables.items()}
    )
    orphan_counts, *_ = run_concurrently(
        spark,
        lambda: require_no_orphans(loaded_tables),
        lambda: organise(loaded_tables, dataset, in_order=["order_items"]),
        lambda: dataset.replace("estimated_statistics", statistics),
    )
    stopwatch.finished("organise")
    dataset.notes.update(ready=True, seed=seed, seconds=stopwatch.report())
    dataset.commit()
    return union_with_label(
        {
            name: dataset[name].agg(
                F.count("*").alias("row_count"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
                F.lit(orphan_counts[name]).cast("long").alias("orphan_rows"),
            )
            for name in SHOP
        }
    )


def gen_customers(
    spark: SparkSession, source: str, count: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate customers. ``count`` defaults to the source's customer count."""
    return synthetic.customers(
        spark, _resolve_row_count(Shop(spark, source), "customers", count), seed
    )


def gen_products(
    spark: SparkSession, source: str, count: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate products in the source's categories, with right-skewed prices."""
    shop = Shop(spark, source)
    category_ids = shop["categories"].select("id")
    return synthetic.products(
        spark, category_ids, _resolve_row_count(shop, "products", count), seed
    )


def gen_orders(
    spark: SparkSession, source: str, count: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate orders for the source's customers, with weighted statuses and uniform dates."""
    shop = Shop(spark, source)
    customer_ids = shop["customers"].select("id")
    return synthetic.orders(
        spark, customer_ids, _resolve_row_count(shop, "orders", count), seed
    )


def gen_order_items(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate two to four lines per source order, priced from the source's products table."""
    shop = Shop(spark, source)
    return synthetic.order_items(shop["orders"], shop["products"], seed)


def _resolve_row_count(shop: Shop, table_name: str, count: int | None) -> int:
    return shop[table_name].count() if count is None else count


def _read_category_names(spark: SparkSession, source: str | None) -> list[str]:
    """Return category names in id order. The lookup is small and fixed, so it is safe to collect."""
    if source is None:
        return list(invented.CATEGORY_NAMES)
    return [name for _, name in sorted(Shop(spark, source)["categories"].collect())]
