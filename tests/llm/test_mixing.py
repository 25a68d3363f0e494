"""Test fitted sampling probabilities against their target marginals."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.plain import documents, edge_case_documents
from tests.support import assert_rows, collect_rows
from tillhouse.llm import mixing, queries
from tillhouse.llm.mixing import (
    MixtureConfig,
    TokenTable,
    mix_documents,
    sample_mixture,
    sampling_probability,
    with_probability,
)
from tillhouse.llm.topics import TopicModel
from tillhouse.operators.frames import literal_frame

DIMENSIONS = ["source", "lang", "topic"]


def compute_shares(rows: list[tuple], col_index: int, weight_fn) -> dict:
    totals = Counter()
    for row in rows:
        totals[row[col_index]] += weight_fn(row)
    return {value: total / totals.total() for value, total in totals.items()}


@pytest.fixture(scope="module")
def sized(spark):
    rng, rows = random.Random(5), []
    for _ in range(5_000):
        source = rng.choice(["web"] * 5 + ["books", "code", "forum", None])
        lang = rng.choice(["en", "en", "de"] if source == "web" else ["en", "de"])
        rows.append(
            (source, lang, rng.choice("aabc"), rng.choice([None, 0, 50, 100, 900]))
        )
    return literal_frame(
        spark, rows, "source string, lang string, topic string, tokens long"
    )


def test_raking_preserves_odds_ratio():
    cells = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    table = TokenTable(cells, [2, 2], np.array([800.0, 100, 200, 100]))
    (row_factors, col_factors), _ = table.rake([np.array([30.0, 30])] * 2)
    fitted = table.supply * row_factors[cells[0]] * col_factors[cells[1]]
    assert fitted == pytest.approx([20, 10, 10, 20], rel=1e-4)


def test_flattening_is_capped_at_available_tokens():
    table = TokenTable([np.arange(3)], [3], np.array([900.0, 1, 100]))
    assert table.flattened(temperature=0.5, budget=201) == pytest.approx([150, 1, 50])


@pytest.mark.parametrize("budget", [0.1, 0.9])
def test_marginals_match_targets_even_if_budget_is_infeasible(sized, budget):
    targets = {
        "source": {"web": 4, "books": 3, "code": 2, None: 1, "absent": 9},
        "lang": {"en": 1, "de": 1},
        "topic": {"a": 2, "b": 3},
    }
    config = MixtureConfig(targets, budget_share=budget)
    probability = sampling_probability(sized, "tokens", DIMENSIONS, config)
    rows = collect_rows(sized.fillna(0).replace("forum", None).select("*", probability))
    assert all(0 <= row[4] <= 1 for row in rows)
    shares = [
        compute_shares(rows, dim, lambda row: row[3] * row[4]) for dim in range(3)
    ]
    assert shares[0] == pytest.approx(
        {"web": 0.4, "books": 0.3, "code": 0.2, None: 0.1}, abs=0.002
    )
    assert shares[1] == pytest.approx({"en": 0.5, "de": 0.5}, abs=0.002)
    assert shares[2] == pytest.approx({"a": 0.4, "b": 0.6, "c": 0}, abs=0.002)
    fraction = sum(row[3] * row[4] for row in rows) / sum(row[3] for row in rows)
    assert (
        fraction == pytest.approx(0.1, rel=1e-3)
        if budget == 0.1
        else 0.2 < fraction < 0.4
    )


def test_rejects_conflicting_targets(sized):
    correlated_df = sized.withColumn("topic", F.col("lang"))
    targets = {"lang": {"en": 1, "de": 1}, "topic": {"en": 3, "de": 1}}
    with pytest.raises(ValueError, match="meets all the targets"):
        sampling_probability(
            correlated_df, "tokens", DIMENSIONS, MixtureConfig(targets)
        )


@pytest.mark.parametrize("cells_in_memory", [0, 10_000])
def test_downsamples_dominant_source_and_keeps_long_tail(
    spark, monkeypatch, cells_in_memory
):
    monkeypatch.setattr(mixing, "_CELLS_IN_MEMORY", cells_in_memory)
    source = F.when(F.col("doc_id") < 2_000, F.col("doc_id").cast("string")).otherwise(
        "hot"
    )
    docs = documents(spark, [(n, "same words everywhere") for n in range(3_000)])
    docs = docs.withColumns({"source": source, "lang": F.lit("en")})
    rows = collect_rows(
        mix_documents(docs).select("doc_id", "source", "probability", "sampled")
    )
    assert [row[2] for row in rows] == pytest.approx(
        [0.1 if r[1] == "hot" else 1 for r in rows]
    )
    assert_rows(
        sample_mixture(docs).select("doc_id"), [row[:1] for row in rows if row[3]]
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_join_based_raking_matches_in_memory_raking(sized, monkeypatch):
    monkeypatch.setattr(mixing, "_SWEEPS", 2)
    df = sized.withColumn("tokens", F.expr("IF(source <=> 'code', 0, tokens)"))
    in_memory = collect_rows(with_probability(df, "tokens", DIMENSIONS).distinct())
    monkeypatch.setattr(mixing, "_CELLS_IN_MEMORY", 0)
    assert_rows(with_probability(df, "tokens", DIMENSIONS).distinct(), in_memory)


def test_topic_model_clusters_by_vocabulary(spark):
    rng = random.Random(2)
    vocabularies = [
        [f"theme{theme}-{word}" for word in range(20)] for theme in range(3)
    ]
    rows = [(n, " ".join(rng.choices(vocabularies[n % 3], k=80))) for n in range(90)]
    topics = collect_rows(TopicModel(documents(spark, rows), "doc_id", count=3).rows)
    assert (
        len({(doc_id % 3, topic) for doc_id, _, topic in topics})
        == len({t[2] for t in topics})
        == 3
    )


def test_edge_case_sampling_is_independent_of_partitioning(spark):
    docs = documents(
        spark, edge_case_documents(), "topic", "probability", "profile", "row"
    ).withColumns({"source": F.when(F.col("doc_id") > 5, "web"), "lang": F.lit(None)})
    mixed = collect_rows(mix_documents(docs))
    assert len(mixed) == len(edge_case_documents()) and all(
        0 < row[-2] <= 1 for row in mixed
    )
    assert_rows(mix_documents(docs.repartition(7)), mixed)
    assert_rows(
        sample_mixture(docs).select("doc_id"), [row[:1] for row in mixed if row[-1]]
    )
    assert mix_documents(docs.limit(0)).isEmpty()


def test_largest_sample_is_flattened_and_matches_expected_shares(spark, samples):
    mixed_df = queries.source_mixture(spark, str(samples / "sf0.1"))
    rows = collect_rows(
        mixed_df.select(*DIMENSIONS, "n_tokens", "probability", "sampled")
    )
    expected_fraction = sum(row[3] * row[4] for row in rows) / sum(
        row[3] for row in rows
    )
    assert expected_fraction == pytest.approx(0.7, abs=0.001)
    for dim in range(3):
        original, expected, sampled = (
            compute_shares(rows, dim, weight_fn)
            for weight_fn in (
                lambda r: r[3],
                lambda r: r[3] * r[4],
                lambda r: r[3] * r[5],
            )
        )
        assert max(expected.values()) < max(original.values())
        assert sampled == pytest.approx(expected, abs=0.025)
