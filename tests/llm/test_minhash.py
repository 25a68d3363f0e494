"""Test MinHash near-duplicate detection against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.plain import (
    documents,
    near_duplicate_rows,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_binomial, assert_matches_sql, assert_rows
from tillhouse.definitions import sql_definition
from tillhouse.llm import linking, queries
from tillhouse.llm.linking import Similarity, spanning_edges
from tillhouse.llm.minhash import MinHash, drop_near_duplicates, near_duplicates


def make_near_duplicate(text: str, n_changes: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"changed{rng.random()}"
    return " ".join(words)


def numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


def test_signature_match_rate_estimates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    texts = [
        numbered_words(9_000 * n + shift, 900) for n in range(60) for shift in (0, 100)
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
    assert_binomial(
        np.count_nonzero(signatures[::2] == signatures[1::2]), 60 * 256, 0.8
    )
    isolated_signatures = minhash.signatures(
        *minhash.shingle_sets(pa.array(["", texts[36], ""]))
    )
    assert (isolated_signatures[1] == signatures[36]).all()


def test_lsh_band_size_depends_on_similarity_threshold():
    assert (MinHash(5, 80).band_rows, MinHash(3, 85).band_rows) == (6, 7)
    with pytest.raises(ValueError, match="similarity"):
        MinHash(similarity_percent=1)


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    chain = [numbered_words(5 * step, 100) for step in (3, 0, 5, 1, 4, 2)]
    # 17 of 20 shingles is exactly the 85% threshold; 16 of 19 is just below it.
    boundary_texts = [
        numbered_words(*span) for span in [(900, 22), (900, 19), (800, 21), (800, 18)]
    ]
    cases = [
        "two WORDS",
        "Two\twords\n",
        "É",
        "é",
        generate_text(1, 29_000),
        generate_text(4, 60),
        generate_text(5, 60),
    ]
    rows = [*edge_case_documents(), *enumerate(chain + boundary_texts + cases, 100)]
    result = near_duplicates(
        documents(spark, rows, "node", "component", "kept"), MinHash(3, 85)
    )
    assert_rows(result, near_duplicate_rows(rows, 3, 85))


def test_group_spanning_many_blocks_preserves_connectivity(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(linking, "_FEW_LANES", 2)
    rng = random.Random(9)
    texts = [generate_text(7, 150)] * 100
    for _ in range(200):
        texts.append(
            make_near_duplicate(rng.choice(texts[90:]), rng.randint(1, 6), rng)
        )
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = near_duplicate_rows(rows, 3, 85)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 150
    small_block_minhash = MinHash(3, 85, block_bytes=9_000)
    assert_rows(near_duplicates(documents(spark, rows), small_block_minhash), expected)


def test_clique_yields_linear_edge_count(spark):
    members = spark.range(20_000).selectExpr(
        "0L AS group",
        "0L AS pivot",
        "40 AS blocks",
        "id AS node",
        "binary('eight by') AS payload",
    )
    similarity = Similarity(MinHash().compare_sets, F.array("payload"), F.lit(1))
    assert spanning_edges(members, similarity, 4_000).count() == 19_999


def test_shared_passage_does_not_cause_all_pairs_comparison(spark, event_log):
    """Each LSH band has a bucket with hundreds of texts; tiling them would shuffle a million rows."""
    passage = numbered_words(0, 70)
    rows = [(n, f"{passage} {numbered_words(100 * n, 30)}") for n in range(1, 3_000)]
    rows += [(-n, f"{text} more") for n, text in rows[:50]]
    with event_log.recording():
        result = near_duplicates(
            documents(spark, rows), MinHash(1, 90, 128, block_bytes=512)
        )
        duplicates_df = result.filter("NOT kept").select("doc_id", "component_id")
        assert_rows(duplicates_df, [(n, -n) for n in range(1, 51)])
    shuffle_bytes = event_log.per_task(
        "Shuffle Write Metrics", "Shuffle Bytes Written"
    ).values()
    assert sum(map(sum, shuffle_bytes)) < 50e6


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_sql_definition(spark, medium):
    job = queries.near_duplicate_groups
    assert_matches_sql(job(spark, medium), medium, sql_definition(job))
