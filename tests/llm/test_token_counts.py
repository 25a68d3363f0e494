"""Test chunked token counts against whole-document encoding."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.corpus import tokenizer_path
from tillhouse.llm.token_counts import count_tokens

PIECE_TOKENIZER_PATH = tokenizer_path(queries.PIECE_TOKENIZER)


def reference_token_counts(path, rows) -> list[tuple]:
    if path.suffix == ".json":
        encode = Tokenizer.from_file(str(path)).encode
    else:
        encode = SentencePieceProcessor(model_file=str(path)).encode
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "name", [queries.PIECE_TOKENIZER, queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER]
)
def test_chunk_boundaries_do_not_affect_counts(spark, name):
    rng, path = random.Random(4), tokenizer_path(name)
    fuzz_texts = ["".join(rng.choices(EDGE_CASE_TEXTS[1:-1], k=80)) for _ in range(30)]
    rows = [
        *edge_case_documents(5_000),
        *enumerate(fuzz_texts, 100),
        (99, generate_text(9, 400).replace(" ", "")),
    ]
    counts = count_tokens(
        documents(spark, rows, "start", "n_tokens"), path, 97, 80
    ).toArrow()
    assert_rows(counts.drop_columns("n_chunks"), reference_token_counts(path, rows))
    assert sum(counts["n_chunks"].to_pylist()) > 3 * len(rows)


def test_overlap_widens_when_chunks_do_not_align(spark):
    text_with_separator = generate_text(1, 100) + "=" * 150 + generate_text(2, 1_000)
    rows = [(1, text_with_separator), (2, "x" + "a" * 900), (3, generate_text(3, 99))]
    counts = sorted(
        collect_rows(count_tokens(documents(spark, rows), PIECE_TOKENIZER_PATH, 41, 40))
    )
    assert [row[:3] for row in counts] == reference_token_counts(
        PIECE_TOKENIZER_PATH, rows
    )
    initial_n_chunks = [len(range(0, len(text) - 40, 41)) for _, text in rows]
    n_chunks = [row[3] for row in counts]
    assert (
        1 < n_chunks[0] < initial_n_chunks[0]
        and n_chunks[1] < initial_n_chunks[1]
        and n_chunks[2] == initial_n_chunks[2]
    )


def test_empty_table(spark):
    assert count_tokens(documents(spark, []), PIECE_TOKENIZER_PATH).isEmpty()


def test_sample_corpus(spark, medium, sample_texts):
    expected = [
        (*row, row[2] > 4_096)
        for row in reference_token_counts(PIECE_TOKENIZER_PATH, sample_texts)
    ]
    counts = queries.token_counts(spark, medium).toArrow()
    assert_rows(counts.drop_columns("n_chunks"), expected)
    assert max(counts["n_chunks"].to_pylist()) > 1
