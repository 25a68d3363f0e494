import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from tests.support import assert_binomial, assert_rows, utc_datetime, collect_rows
from tillhouse.functions import draws, money, times
from tillhouse.operators.frames import literal_frame


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    rng = random.Random(1)
    cases = [
        (2649, 2),
        (-2649, 2),
        (9_999_999, 20_000_000),
        (1, 2),
        (0, 7),
        (10**27 + 1, 2),
    ]
    cases += [
        (rng.randint(-(10**9), 10**9), rng.choice([2, 3, 8, 10**6])) for _ in range(200)
    ]

    def compute_ratio(cents: int, count: int) -> Decimal:
        rounded = math.floor(abs(Fraction(cents, count)) + Fraction(1, 2))
        return Decimal(rounded if cents >= 0 else -rounded).scaleb(-2)

    rows = [(Decimal(cents).scaleb(-2), count) for cents, count in cases]
    df = literal_frame(
        spark, [*rows, (Decimal(1), 0)], "amount decimal(38,2), n bigint"
    )
    ratios_df = df.select(money.rounded_ratio(F.col("amount"), F.col("n")))
    assert_rows(
        ratios_df, [*((compute_ratio(*case),) for case in cases), (None,)], ordered=True
    )


def test_timestamps_are_formatted_in_utc_and_truncated_to_milliseconds(spark):
    inputs = [
        "2024-03-10T02:30:00.000999",
        "1969-12-31T23:59:59.999999",
        "2026-06-15T00:00:00.05",
    ]
    df = literal_frame(
        spark, [(utc_datetime(text),) for text in inputs], "at timestamp"
    )
    assert collect_rows(
        df.select(times.format_iso_timestamp("at"), times.to_utc_date("at"))
    ) == [
        ("2024-03-10T02:30:00.000Z", date(2024, 3, 10)),
        ("1969-12-31T23:59:59.999Z", date(1969, 12, 31)),
        ("2026-06-15T00:00:00.050Z", date(2026, 6, 15)),
    ]


def test_draws_do_not_depend_on_partitioning(spark):
    draw = draws.RandomDraws(1, "things", "id")("size")
    single_df, multi_df = (
        spark.range(500, numPartitions=n).select("id", draw) for n in (1, 7)
    )
    assert collect_rows(single_df) == collect_rows(multi_df)


def test_draws_are_uniform_and_independent(spark):
    trials = 40_000
    rng = draws.RandomDraws(1, "things", "id")
    streams = [
        rng("size"),
        rng("colour"),
        draws.RandomDraws(2, "things", "id")("size"),
        draws.RandomDraws(1, "others", "id")("size"),
        draws.RandomDraws(1, "things", F.col("id") + 1)("size"),
    ]
    values = np.array(collect_rows(spark.range(trials).select(streams)))
    assert values.min() >= 0 and values.max() < 1
    for other in values.T[1:]:
        for count in np.histogram2d(values[:, 0], other, bins=5, range=[[0, 1]] * 2)[
            0
        ].flat:
            assert_binomial(count, trials, 1 / 25)


def test_sampling_at_unit_interval_boundaries(spark):
    df = literal_frame(spark, [(0.0,), (0.25,), (1 - 2**-53,)], "u double")
    draw = F.col("u")
    sampled_df = df.select(
        draws.uniform_int(draw, 2, 4),
        draws.uniform_choice(draw, ["a", "b", "c", "d"]),
        draws.weighted_choice(draw, [0, 1, 3, 0]),
        draws.skewed_amount(draw, draw, 0.99, 1990),
    )
    assert collect_rows(sampled_df) == [
        (2, "a", 2, Decimal("0.99")),
        (2, "b", 3, Decimal("125.37")),
        (4, "d", 3, Decimal("1990.99")),
    ]
