"""Check that query plans scale to large datasets."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_rows
from tillhouse.operators import synthetic
from tillhouse.operators.joins import join_in_slices, join_parents
from tillhouse.plans import catalogue, reports
from tillhouse.session import session_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_filters_and_projections_are_pushed_down(spark, small, plan_of):
    assert "EqualTo(status_id,1)" in plan_of(reports.pending_orders(spark, small))
    plan = plan_of(reports.top_products_by_units(spark, small))
    assert "ReadSchema: struct<product_id:bigint,quantity:int>" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "report",
    [reports.category_sales, reports.loyal_customers, reports.country_order_value],
)
def test_reports_do_not_force_broadcast(spark, small, plan_of, report):
    assert not re.search(
        "Broadcast|Cartesian|Python|Expand", plan_of(report(spark, small))
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark, small, plan_of):
    plan = plan_of(catalogue.top_products_per_category(spark, small))
    assert "row_number(), 10, Partial" in plan


def test_synthetic_order_items_avoid_shuffles_and_joins(spark, plan_of):
    items_df = synthetic.order_items_without_shuffle(
        spark, orders=100_000, products=50, per_order=(2, 4), seed=1
    )
    assert not re.search("Exchange|Join|from_json", plan_of(items_df))
    row_count, distinct_count, max_id = items_df.agg(
        F.count("*"), F.count_distinct("id"), F.max("id")
    ).first()
    assert row_count == distinct_count == max_id


@pytest.fixture
def children(spark):
    """Return skewed rows: a third have key 0 and a quarter have a null key."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 8 > 2 THEN id % 1000 END")
    return spark.range(12_000, numPartitions=16).withColumn("key", key)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, children, plan_of, how):
    parents_df = spark.range(0, 1_000, 2).selectExpr(
        "int(id) AS key", "id * 7 AS value"
    )
    salted_df = join_parents(children, parents_df, "key", how)
    assert "_salt" in plan_of(salted_df)
    assert_rows(salted_df, collect_rows(children.join(parents_df, "key", how)))


@pytest.mark.usefixtures("like_a_cluster")
def test_hot_and_null_keys_are_salted_when_joining_an_aggregate(children):
    joined_df = join_parents(children, children.groupBy("key").count(), "key", "left")
    key_partitions = collect_rows(joined_df.select("key", F.spark_partition_id()))
    for hot_key in (0, None):
        assert (
            len({partition for key, partition in key_partitions if key == hot_key}) >= 4
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_detects_hot_keys_when_joins_inflate_size_estimate(spark, children, plan_of):
    inflated_df = children.join(spark.range(12_000), "id").join(
        spark.range(12_000), "id"
    )
    assert "_salt" in plan_of(
        join_parents(inflated_df, spark.range(9).toDF("key"), "key")
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_salting_preserves_column_pruning(spark, awkward, plan_of):
    plan = plan_of(catalogue.idle_products(spark, awkward))
    assert (
        "_salt" in plan
        and "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan
    )


def test_salting_scales_with_shuffle_partitions(spark, plan_of):
    """Key 0 has 0.08% of the rows, about three times the average size of 4,000 partitions."""
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "if(id % 1250 = 0, 0, id) AS key"
    )
    settings = {
        "spark.sql.shuffle.partitions": "4000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        assert "THEN 16 ELSE 1" in plan_of(
            join_parents(df, spark.range(9).toDF("key"), "key")
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_many_to_many_join_spreads_hot_key_across_partitions(spark, children):
    partners_df = spark.range(6).selectExpr("id % 2 AS key", "id AS partner")
    joined_df = join_in_slices(children, partners_df, "key", slice_rows=100)
    assert_rows(joined_df, collect_rows(children.join(partners_df, "key")))
    assert (
        len(
            set(
                collect_rows(joined_df.filter("key = 0").select(F.spark_partition_id()))
            )
        )
        >= 6
    )
