"""Exact product co-occurrence counts for orders of any size.

Enumerating all pairs in a basket is quadratic in its size, so baskets are split into two classes.
Ordinary baskets have a bounded number of lines, so their pairs are counted directly. Large baskets
are never collected into an array or fully expanded: they stay as one row per product, and
candidate itemsets are matched against them with joins.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null
from tillhouse.operators.frames import top_per_group, union_all
from tillhouse.operators.joins import (
    repartition_for_fan_out,
    join_in_slices,
    join_parents,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.workspace import stage, stage_and_count

# Target rows per join slice: products of one large basket, or candidates for one product.
_SLICE_ROWS = 256


def member_columns(size: int) -> list[str]:
    """Return the column names for an itemset's items, which are stored in ascending order."""
    return [f"item_{position}" for position in range(1, size + 1)]


def explode_subsets(
    df: DataFrame, array_col: str, size: int, *passthrough_cols: str
) -> DataFrame:
    """Return one row per ``size``-element subset of the short, sorted array ``array_col``."""
    df = df.select(*passthrough_cols, F.col(array_col).alias("rest"))
    output_cols = list(passthrough_cols)
    for item_col in member_columns(size):
        exploded = df.select("*", F.posexplode("rest").alias("at", item_col))
        output_cols.append(item_col)
        remaining_items = F.slice("rest", F.col("at") + 2, F.size("rest"))
        df = exploded.select(*output_cols, remaining_items.alias("rest"))
    return df.drop("rest")


class Baskets:
    """The distinct products in each order, split by order size.

    ``ordinary`` has a sorted ``products`` array for each order with at most ``ordinary_lines``
    lines. ``large`` has one row per ``order_id`` and ``product_id`` for the remaining orders. The
    threshold affects performance only, not results.
    """

    def __init__(self, order_lines: DataFrame, ordinary_lines: int):
        self._spark = order_lines.sparkSession
        order_lines = order_lines.select("order_id", "product_id")
        line_counts = order_lines.groupBy("order_id").count()
        large_orders, large_count = stage_and_count(
            line_counts.filter(F.col("count") > ordinary_lines)
        )
        ordinary = (
            join_parents(order_lines, large_orders, "order_id", "left_anti")
            .groupBy("order_id")
            .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
        )
        large = join_parents(
            order_lines, large_orders, "order_id", "left_semi"
        ).distinct()
        (self.ordinary, ordinary_count), self.large = run_concurrently(
            self._spark, lambda: stage_and_count(ordinary), lambda: stage(large)
        )
        self.count = ordinary_count + large_count
        self._large_count = large_count

    def orders_per_product(self) -> DataFrame:
        """Count the baskets containing each ``product_id``, as ``orders_count``."""
        ordinary_items = self.ordinary.select(F.explode("products").alias("product_id"))
        all_items = ordinary_items.union(self.large.select("product_id"))
        return all_items.groupBy("product_id").agg(F.count("*").alias("orders_count"))

    def ordinary_counts(self, size: int) -> DataFrame:
        """Count the ordinary baskets containing each itemset of ``size``, as ``orders_count``."""
        itemsets = explode_subsets(
            self.ordinary.filter(F.size("products") >= size), "products", size
        )
        return stage(
            itemsets.groupBy(itemsets.columns).agg(F.count("*").alias("orders_count"))
        )

    def frequent_sets(self, min_orders: int, max_size: int) -> dict[int, DataFrame]:
        """Return itemsets in at least ``min_orders`` baskets, with counts, keyed by size from 2 up.

        As in Apriori, each size builds on the previous one: a basket contributes only unions of
        two of its frequent itemsets. A frequent itemset either occurs in an ordinary basket or is
        frequent in the large baskets alone. The latter are generated by extending smaller itemsets
        that are also frequent in the large baskets.
        """
        item_counts = self.orders_per_product().toDF(*member_columns(1), "orders_count")
        frequent = {1: stage(item_counts.filter(F.col("orders_count") >= min_orders))}
        basket_itemsets = self.ordinary.select(
            "order_id", F.explode("products").alias(*member_columns(1))
        )
        frequent_in_large = {}
        for size in range(2, max_size + 1):
            item_cols = member_columns(size)
            basket_itemsets = _generate_candidates(
                basket_itemsets, frequent[size - 1], size
            )
            counts = basket_itemsets.groupBy(item_cols).agg(
                F.count("*").alias("orders_count")
            )
            if self._large_count:
                can_reach_min_support = (
                    F.col("orders_count") + self._large_count >= min_orders
                )
                counts = stage(counts.filter(can_reach_min_support))
                large_candidates = (
                    _extend_itemsets(frequent_in_large, size)
                    if frequent_in_large
                    else self._large_only_pairs(min_orders)
                )
                large_support = stage(
                    self._large_counts(counts.select(item_cols).union(large_candidates))
                )
                frequent_in_large[size] = large_support.filter(
                    F.col("large_orders") >= min_orders
                )
                partial_counts = counts.union(
                    large_support.select(*item_cols, "large_orders")
                )
                counts = partial_counts.groupBy(item_cols).agg(
                    F.sum("orders_count").alias("orders_count")
                )
            frequent[size] = stage(counts.filter(F.col("orders_count") >= min_orders))
        del frequent[1]
        return frequent

    def neighbour_counts(self, ordinary_pairs: DataFrame) -> DataFrame:
        """Count the distinct products that co-occur with each product, as ``neighbours``."""
        item_cols = member_columns(2)
        pairs = ordinary_pairs.select(item_cols)
        pairs_in_large = stage(self._large_counts(pairs))
        ordinary_only = pairs.join(pairs_in_large, item_cols, "left_anti").select(
            F.explode(F.array(*item_cols)).alias("product_id"),
            F.lit(1).alias("neighbours"),
        )
        return (
            ordinary_only.unionByName(self._large_neighbour_counts())
            .groupBy("product_id")
            .agg(F.sum("neighbours").alias("neighbours"))
        )

    @cached_property
    def _sized_large(self) -> DataFrame:
        """``large`` with each basket's product count added as ``basket_size``."""
        basket_sizes = self.large.groupBy("order_id").agg(
            F.count("*").alias("basket_size")
        )
        return stage(join_parents(self.large, basket_sizes, "order_id"))

    @cached_property
    def _reach(self) -> DataFrame:
        """The number of large baskets containing each product in ``large``."""
        return stage(self.large.groupBy("product_id").count())

    def _large_counts(self, candidates: DataFrame) -> DataFrame:
        """Count the large baskets containing each candidate itemset, as ``large_orders``.

        Candidates with no match are omitted. Only baskets containing an itemset's least frequent
        item (``rarest``) are probed, so a best seller that is in every basket adds no extra work.
        ``commonest`` is the itemset's most frequent item.
        """
        item_cols = candidates.columns
        ranked = candidates
        sort_keys = []
        for item_col in item_cols:
            support_col = f"{item_col}_reach"
            ranked = join_parents(
                ranked,
                self._reach.toDF(item_col, support_col),
                item_col,
                like=candidates,
            )
            sort_keys.append(
                F.struct(F.col(support_col).alias("reach"), F.col(item_col).alias("id"))
            )
        least_frequent = F.least(*sort_keys)["id"]
        most_frequent = F.greatest(*sort_keys)["id"]
        ranked = ranked.select(
            *item_cols, least_frequent.alias("rarest"), most_frequent.alias("commonest")
        )

        baskets = self.large.toDF("order_id", "rarest")
        matches = join_in_slices(
            stage(ranked.distinct()), baskets, "rarest", _SLICE_ROWS
        )
        for item_col in item_cols:
            basket_items = self.large.toDF("order_id", item_col)
            matches = join_parents(
                matches,
                basket_items,
                basket_items.columns,
                "left_semi",
                like=self.large,
            )
        return matches.groupBy(ranked.columns).agg(F.count("*").alias("large_orders"))

    def _large_only_pairs(self, min_orders: int) -> DataFrame:
        """Return a superset of the pairs that occur in at least ``min_orders`` large baskets.

        The smallest basket containing such a pair cannot be among the ``min_orders - 1`` largest
        baskets of either product, so those are excluded. This is the prefix filter used in set
        similarity joins; it prevents the very largest baskets from generating any pairs.
        """
        order_by = [F.desc("basket_size"), "order_id"]
        largest_baskets = top_per_group(
            self._sized_large, ["product_id"], order_by, min_orders - 1
        )
        prefix_items = stage(
            self.large.join(largest_baskets, ["order_id", "product_id"], "left_anti")
        )
        first_col, second_col = member_columns(2)
        right_items = prefix_items.withColumnRenamed("product_id", second_col)
        pairs = join_in_slices(prefix_items, right_items, "order_id", _SLICE_ROWS)
        pairs = pairs.select(F.col("product_id").alias(first_col), second_col)
        return pairs.filter(F.col(first_col) < F.col(second_col))

    def _large_neighbour_counts(self) -> DataFrame:
        """Count each product's distinct neighbours across all of its large baskets.

        Products in exactly the same large baskets have the same count, so it is computed for one
        representative per group. Its largest basket (``home``) is counted by size alone; only its
        other baskets are expanded, to count the products that are not also in the largest one.
        """
        basket_hashes = (
            F.bit_xor(F.xxhash64(F.lit(salt), "order_id")) for salt in (1, 2)
        )
        largest_basket = F.max(F.struct("basket_size", "order_id"))
        products = stage(
            self._sized_large.groupBy("product_id").agg(
                F.array(F.count("*"), *basket_hashes).alias("baskets"),
                largest_basket.alias("home"),
            )
        )
        representatives = products.groupBy("baskets", "home").agg(
            F.min("product_id").alias("product_id"), F.count("*").alias("group_size")
        )
        basket_items = stage(join_parents(self.large, representatives, "product_id"))

        neighbour_items = basket_items.select(
            "order_id", F.col("product_id").alias("other"), "group_size"
        )
        other_baskets = basket_items.filter(
            F.col("order_id") != F.col("home.order_id")
        ).drop("group_size")
        extra_neighbour_counts = (
            join_in_slices(other_baskets, neighbour_items, "order_id", _SLICE_ROWS)
            .select(
                "baskets",
                F.col("home.order_id").alias("order_id"),
                "other",
                "group_size",
            )
            .distinct()
            .join(neighbour_items, ["order_id", "other"], "left_anti")
            .groupBy("baskets")
            .agg(F.sum("group_size").alias("elsewhere"))
        )
        neighbour_count = F.col("home.basket_size") - 1 + zero_if_null("elsewhere")
        return join_parents(products, extra_neighbour_counts, "baskets", "left").select(
            "product_id", neighbour_count.alias("neighbours")
        )


def union_itemsets(itemsets_by_size: dict[int, DataFrame]) -> DataFrame:
    """Union itemsets of all sizes as ``product_ids``, ``set_size`` and ``orders_count``."""
    return union_all(
        itemsets.select(
            F.array(*member_columns(size)).alias("product_ids"),
            F.lit(size).alias("set_size"),
            "orders_count",
        )
        for size, itemsets in itemsets_by_size.items()
    )


def _generate_candidates(
    basket_itemsets: DataFrame, frequent: DataFrame, size: int
) -> DataFrame:
    """Merge each basket's pairs of frequent itemsets that differ only in their last item."""
    item_cols = member_columns(size)
    *prefix_cols, suffix_col = item_cols[:-1]
    suffixes = stage(
        join_parents(basket_itemsets, frequent, item_cols[:-1], "left_semi")
        .groupBy("order_id", F.array(*prefix_cols).cast("array<bigint>").alias("stem"))
        .agg(F.sort_array(F.collect_list(suffix_col)).alias("endings"))
        .filter(F.size("endings") > 1)
    )
    pairs = explode_subsets(
        repartition_for_fan_out(suffixes, "order_id", "stem"),
        "endings",
        2,
        "order_id",
        "stem",
    )
    prefix_items = (F.col("stem")[i] for i in range(len(prefix_cols)))
    return pairs.select("order_id", *prefix_items, *member_columns(2)).toDF(
        "order_id", *item_cols
    )


def _extend_itemsets(frequent_in_large: dict[int, DataFrame], size: int) -> DataFrame:
    """Extend each itemset of ``size - 1`` with a product more frequent than any of its items.

    Extending in ascending frequency order limits join fan-out: a best seller is added to many
    itemsets, but is never the join key that expands to its many co-occurring products.
    """
    extensions = frequent_in_large[2].select(
        "rarest", F.col("commonest").alias("added")
    )
    extended = join_parents(
        frequent_in_large[size - 1], extensions.toDF("commonest", "added"), "commonest"
    )
    extended = extended.join(extensions, ["rarest", "added"], "left_semi")
    sorted_items = F.sort_array(F.array(*member_columns(size - 1), "added"))
    return extended.select(
        *(sorted_items[i].alias(name) for i, name in enumerate(member_columns(size)))
    )
