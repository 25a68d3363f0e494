"""Test that distributed ordering matches window functions when groups span many partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_rows
from tillhouse.operators import ordering

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def events(spark):
    """Return skewed events: key 5 has over half of the rows, and some keys and notes are null."""
    row_id = F.col("id")
    return spark.range(600).select(
        F.when(row_id % 2 == 0, 5).when(row_id % 7 != 0, row_id % 23).alias("key"),
        (row_id * 7_919 % 601).alias("time"),
        (row_id % 11 - 4).alias("amount"),
        F.when(row_id % 3 != 0, row_id).alias("note"),
    )


@pytest.mark.parametrize(
    ("within", "group_bound"), [(["key"], None), (["key"], 600), ([], None)]
)
def test_scans_match_window_functions(events, within, group_bound):
    window = Window.partitionBy(*within).orderBy(F.desc("time"))
    actual_df = ordering.with_ordered_scans(
        events,
        [F.desc("time")],
        within,
        group_bound,
        number=ordering.row_number(),
        total=ordering.running_sum("amount"),
        before=ordering.lag_scan("note"),
        after=ordering.lead_scan("note"),
    )
    window_fns = (F.row_number(), F.sum("amount"), F.lag("note"), F.lead("note"))
    assert_rows(
        actual_df,
        collect_rows(events.select("*", *(fn.over(window) for fn in window_fns))),
    )


def test_row_numbers_are_consecutive_after_large_offset(events):
    numbered_df = ordering.number_rows(events, ["time"], "id", after=2**62)
    times = sorted(time for (time,) in collect_rows(events.select("time")))
    assert_rows(numbered_df.select("id", "time"), enumerate(times, start=2**62 + 1))


def test_number_rows_without_shuffle_skips_empty_partitions(spark):
    df = spark.range(100, numPartitions=10).filter("id < 15 or id > 70")
    expected = enumerate([*range(15), *range(71, 100)], start=1)
    assert_rows(
        ordering.number_rows_without_shuffle(df, "n").select("n", "id"), expected
    )


def test_tied_values_get_same_quantile_score(events):
    amounts = [amount for (amount,) in collect_rows(events.select("amount"))]
    expected = [
        (amount, 1 + 4 * sum(x < amount for x in amounts) // 600) for amount in amounts
    ]
    assert_rows(
        ordering.with_quantile_scores(events.select("amount"), 4, tile=F.col("amount")),
        expected,
    )
