"""Test quality signals against pure Python, exact binomial bounds, and cutoffs on held-out rows."""

import random
from fractions import Fraction
from itertools import accumulate
from math import comb

import pytest
from pyspark.sql import functions as F

from tests.llm.plain import base_signals, documents, edge_case_documents, generate_text
from tests.support import assert_rows, collect_rows
from tillhouse.llm import quality, queries
from tillhouse.llm.binomial import critical_count
from tillhouse.llm.corpus import read_table
from tillhouse.operators.frames import literal_frame

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def make_labels_df(spark, rows):
    return literal_frame(spark, rows, "doc_id long, quality int")


@pytest.mark.parametrize("trials", [0, 1, 58, 59, 400, 1_500])
def test_critical_count_matches_exact_binomial_cdf(trials):
    p = Fraction(1, 20)
    pmf = (comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials // 9))
    n_significant = sum(tail <= p for tail in accumulate(pmf))
    assert critical_count(trials, 0.05, 0.05) == n_significant - 1


def test_signals_match_reference_on_edge_cases(spark):
    rng = random.Random(6)
    fragments = [
        "a",
        "b",
        "é#",
        "abcdefgh",
        "abcdefgh\x00",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\u00a0",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 200))) for _ in range(200)
    ]
    rows = [
        *edge_case_documents(),
        *enumerate([*fuzz_texts, "x\nx", "x", "a b a b a", "a b"], 100),
    ]
    docs = documents(spark, rows, "kept", "stratum").withColumn("lang", F.lit(None))
    labels = make_labels_df(spark, [(50, None), (None, 1), (60, 1), (60, 0)])
    evaluated_df = quality.evaluate_quality(docs, labels)
    expected = [
        (doc_id, *base_signals(text), not base_signals(text)[-1])
        for doc_id, text in rows
    ]
    assert_rows(evaluated_df.select("doc_id", *BASE_COLUMNS, "kept"), expected)


def test_empty_table(spark):
    docs = documents(spark, [], "lang")
    assert quality.drop_low_quality(docs, make_labels_df(spark, [])).isEmpty()


def test_false_rejection_rate_is_bounded_per_stratum(spark):
    """Good texts in one minority language use more uppercase, so the global cutoff is too strict."""
    rng = random.Random(7)

    def make_text(seed: int, min_rate: float, max_rate: float) -> str:
        uppercase_rate = rng.uniform(min_rate, max_rate)
        return " ".join(
            w.upper() if rng.random() < uppercase_rate else w
            for w in generate_text(seed, 60).split()
        )

    specs = [("calm", 1, 0, 0.02)] * 2_000 + [("calm", 0, 0.2, 1)] * 6_000
    specs += [(None, 1, 0, 0.35)] * 500 + [("rare", 1, 0.9, 1)] * 20
    rows = [
        (doc_id, make_text(doc_id, *rate_range), lang)
        for doc_id, (lang, _, *rate_range) in enumerate(specs)
    ]
    docs = literal_frame(spark, rows, "doc_id long, text string, lang string")
    labels = make_labels_df(
        spark, [(doc_id, spec[1]) for doc_id, spec in enumerate(specs) if doc_id % 2]
    )
    evaluated = collect_rows(
        quality.evaluate_quality(docs, labels).select("doc_id", "kept", "slack")
    )

    def get_held_out_stats(*group) -> tuple[float, set]:
        held_out = [
            row for row in evaluated if row[0] % 2 == 0 and specs[row[0]][:2] == group
        ]
        return sum(not kept for _, kept, _ in held_out) / len(held_out), {
            row[2] for row in held_out
        }

    assert get_held_out_stats("calm", 1)[0] <= 0.05 and get_held_out_stats("calm", 1)[
        1
    ] == {1.0}
    assert get_held_out_stats("calm", 0)[0] >= 0.9
    assert (
        get_held_out_stats(None, 1)[0] <= 0.05
        and min(get_held_out_stats(None, 1)[1]) > 1
    )
    assert get_held_out_stats("rare", 1) == (0, {None})


def test_sample_corpus(spark, medium, sample_texts):
    verdicts = queries.quality_verdicts(spark, medium).select("doc_id", *BASE_COLUMNS)
    assert_rows(
        verdicts, [(doc_id, *base_signals(text)) for doc_id, text in sample_texts]
    )


def test_held_out_accuracy_on_largest_sample(spark, samples, capsys):
    docs, labels = (
        read_table(spark, str(samples / "sf0.1"), n) for n in ("documents", "labels")
    )
    evaluated_df = quality.evaluate_quality(docs, labels.filter("doc_id % 4 > 0"))
    held_out_df = evaluated_df.filter("NOT base_failed").join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    pass_rates = dict(
        collect_rows(
            held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.15

    expected = collect_rows(evaluated_df.filter("kept").select("doc_id"))
    filtered_df = quality.drop_low_quality(docs, labels.filter("doc_id % 4 > 0"))
    assert_rows(filtered_df.select("doc_id"), expected)
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange hash" not in plan
