import math
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_binomial, assert_rows, collect_rows, source_rows
from tillhouse.functions import invented
from tillhouse.operators import synthetic
from tillhouse.operators.constraints import IntegrityError
from tillhouse.plans import generation, reports, stand_ins
from tillhouse.schema import SHOP, STATUSES
from tillhouse.sources.dataset import Dataset

SIZES = {"customers": 1_500, "products": 80, "orders": 7_000}


def assert_shares(values, expected_shares: dict) -> None:
    counts = Counter(values)
    assert counts.keys() <= expected_shares.keys()
    for value, share in expected_shares.items():
        assert_binomial(counts[value], counts.total(), share)


def assert_uniform(values, options) -> None:
    assert_shares(values, dict.fromkeys(options, 1 / len(options)))


def assert_uniform_over_ids(sampled_ids, ids) -> None:
    decile_by_id = {key: 10 * i // len(ids) for i, key in enumerate(sorted(ids))}
    assert_uniform((decile_by_id[key] for key in sampled_ids), range(10))


def assert_trading_times(timestamps) -> None:
    assert all(ts.microsecond % 1_000 == 0 for ts in timestamps)
    period = invented.CLOSED - invented.OPENED
    assert_uniform(
        (8 * (ts - invented.OPENED) // period for ts in timestamps), range(8)
    )


def assert_skewed_prices(prices) -> None:
    assert Decimal("0.99") <= min(prices) and max(prices) <= Decimal("1990.99")
    for limit in (50, 372, 1_200):
        scaled_limit = (limit - 0.99) / 1990
        cumulative_count = sum(price <= limit for price in prices)
        assert_binomial(
            cumulative_count, len(prices), scaled_limit * (1 - math.log(scaled_limit))
        )


def assert_identities(ids, names, emails) -> None:
    for key, name, email in zip(ids, names, emails):
        first, last = name.split(" ")
        assert email.startswith(f"{first}.{last}.{key}@".lower()) and email.endswith(
            ".example"
        )


def assert_locations(cities, countries) -> None:
    domestic_cities = [
        city for city, country in zip(cities, countries) if country == "Estonia"
    ]
    assert_binomial(len(domestic_cities), len(cities), 0.7)
    assert_uniform(domestic_cities, invented.DOMESTIC_CITIES)


def columns(df) -> list[tuple]:
    return list(zip(*sorted(collect_rows(df))))


def read_sorted_ids(source: str, table_name: str) -> list[int]:
    return sorted(row[0] for row in source_rows(source, table_name))


def test_gen_customers(spark, medium):
    customers_df = generation.gen_customers(spark, medium)
    ids, names, emails, cities, countries, signup_times = columns(customers_df)
    assert ids == tuple(range(1, len(read_sorted_ids(medium, "customers")) + 1))
    assert_identities(ids, names, emails)
    assert_locations(cities, countries)
    assert_trading_times(signup_times)


def test_gen_products(spark, awkward):
    ids, names, categories, prices = columns(
        generation.gen_products(spark, awkward, count=5_000)
    )
    assert ids == tuple(range(1, 5_001)) and all(names)
    assert_uniform(categories, read_sorted_ids(awkward, "categories"))
    assert_skewed_prices(prices)


def test_gen_orders(spark, medium):
    ids, customers, statuses, days = columns(generation.gen_orders(spark, medium))
    assert ids == tuple(range(1, len(read_sorted_ids(medium, "orders")) + 1))
    assert_uniform_over_ids(customers, read_sorted_ids(medium, "customers"))
    assert_shares(statuses, {1: 0.05, 2: 0.15, 3: 0.15, 4: 0.60, 5: 0.05})
    assert_uniform(((day - date(2022, 1, 1)).days // 125 for day in days), range(13))
    assert (min(days), max(days)) == (date(2022, 1, 1), date(2026, 6, 13))


def test_gen_order_items(spark, awkward):
    ids, orders, products, quantities, prices = columns(
        generation.gen_order_items(spark, awkward)
    )
    price_by_product = {row[0]: row[3] for row in source_rows(awkward, "products")}
    assert ids == tuple(range(1, len(ids) + 1)) and list(orders) == sorted(orders)
    assert sorted(set(orders)) == read_sorted_ids(awkward, "orders")
    assert_uniform(Counter(orders).values(), [2, 3, 4])
    assert_uniform(quantities, range(1, 6))
    assert_uniform_over_ids(products, price_by_product)
    assert prices == tuple(price_by_product[product] for product in products)


def test_items_of_shuffled_orders_are_numbered_across_partitions(spark, like_a_cluster):
    orders_df = synthetic.id_range(spark, 2_000).repartition(5)
    products_df = synthetic.products(spark, range(1, 4), 30, seed=7)
    expected_df = synthetic.order_items_without_shuffle(
        spark, 2_000, 30, invented.LINES_PER_ORDER, seed=7
    )
    assert_rows(
        synthetic.order_items(orders_df, products_df, seed=7), collect_rows(expected_df)
    )
    assert synthetic.order_items(orders_df.limit(0), products_df, seed=7).isEmpty()


def test_generated_rows_depend_on_seed_but_not_on_cluster_config(
    spark, awkward, request
):
    baseline = collect_rows(generation.gen_order_items(spark, awkward))
    assert sorted(
        collect_rows(generation.gen_order_items(spark, awkward, seed=1))
    ) != sorted(baseline)
    request.getfixturevalue("like_a_cluster")
    assert_rows(generation.gen_order_items(spark, awkward), baseline)


def test_generating_child_rows_requires_parent_rows(spark, empty):
    assert generation.gen_orders(spark, empty).isEmpty()
    with pytest.raises(ValueError, match="customer_id"):
        generation.gen_orders(spark, empty, count=1)


def test_fan_out_emits_no_rows_for_zero_count(spark):
    assert_rows(
        synthetic.fan_out(spark.range(3), F.col("id")), [(1, 1), (2, 1), (2, 2)]
    )


def test_synthetic_replacements_preserve_ids_and_follow_generation_rules(spark, medium):
    def generate(job, table_name):
        ids, *values = columns(job(spark, medium))
        assert sorted(set(ids)) == read_sorted_ids(medium, table_name)
        return ids, *values

    assert_identities(*generate(stand_ins.stand_in_identities, "customers"))
    assert_locations(*generate(stand_ins.stand_in_locations, "customers")[1:])
    assert_uniform(
        generate(stand_ins.stand_in_cities, "customers")[1], invented.DOMESTIC_CITIES
    )
    assert_trading_times(generate(stand_ins.stand_in_signup_times, "customers")[1])
    assert_uniform(
        (int(4 * u) for u in generate(stand_ins.customer_draws, "customers")[1]),
        range(4),
    )
    assert_skewed_prices(generate(stand_ins.stand_in_prices, "products")[1])
    statuses = generate(stand_ins.stand_in_statuses, "orders")[1]
    assert_shares(statuses, dict(enumerate(invented.STATUS_SHARES, start=1)))
    assert_uniform(
        Counter(generate(stand_ins.stand_in_line_slots, "orders")[0]).values(),
        [2, 3, 4],
    )
    assert_uniform(
        generate(stand_ins.stand_in_quantities, "order_items")[1], range(1, 6)
    )


def test_rebuild_overwrites_dataset_with_valid_data(spark, corner, target):
    previous_dataset = Dataset(spark, target)
    previous_dataset.replace("leftover", spark.range(1))
    previous_dataset.commit()

    summary_df = generation.rebuild_dataset(spark, corner, target, **SIZES)
    dataset = Dataset(spark, target)
    item_count = dataset["order_items"].count()
    counts = dict(zip(SHOP, [3, 5, *SIZES.values(), item_count]))
    assert_rows(
        summary_df, [(name, count, 1, count, 0) for name, count in counts.items()]
    )
    assert_rows(reports.table_row_counts(spark, target), counts.items())
    assert_rows(dataset["order_statuses"], enumerate(STATUSES, start=1))
    assert_rows(
        dataset["order_items"], collect_rows(generation.gen_order_items(spark, target))
    )
    assert "leftover" not in dataset and dataset.notes["ready"]
    assert dataset["estimated_statistics"].count() == 23
    assert sum(len(table.sorted_copies) for table in dataset.tables.values()) == 6


def test_rebuild_fails_on_orphan_rows_without_committing(spark, target, monkeypatch):
    monkeypatch.setattr(invented, "STATUS_SHARES", (1, 1, 1, 1, 1, 1))
    with pytest.raises(IntegrityError, match="orders"):
        generation.rebuild_dataset(
            spark, target=target, customers=5, products=5, orders=100
        )
    assert Dataset(spark, target).version == 0
