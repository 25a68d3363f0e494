"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.plain import EDGE_CASE_TEXTS, documents, edge_case_documents, sha256
from tests.support import assert_rows
from tillhouse.llm import bpe, encoders, queries
from tillhouse.llm.corpus import tokenizer_path
from tillhouse.operators.frames import literal_frame

BYTES, WORDS = (
    tokenizer_path(name) for name in (queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER)
)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(BYTES))

edge_case_fragments = st.sampled_from(
    [" ", "  ", "\n", "\u00a0", "'s", "aa", "<|endoftext|>", *"Σ7.,"]
)
texts = st.lists(edge_case_fragments | st.text(max_size=3), max_size=12).map("".join)


def reference_token_ids(
    text: str | None, tokenizer: Tokenizer = REFERENCE_TOKENIZER
) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_batch(encoder, batch: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(batch, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(BYTES.read_bytes())


@pytest.fixture(scope="module")
def word_library():
    return Tokenizer.from_file(str(WORDS)), encoders.library_encoder(WORDS.read_bytes())


@settings(max_examples=300, deadline=None, database=None)
@example(batch=["a\n\n", "b"])
@given(batch=st.lists(texts, min_size=1, max_size=4))
def test_encode_matches_reference_tokenizer(codec, word_library, batch):
    assert encode_batch(codec, batch) == [reference_token_ids(text) for text in batch]
    tokenizer, cached_encoder = word_library
    assert encode_batch(cached_encoder, batch) == [
        reference_token_ids(text, tokenizer) for text in batch
    ]


@settings(deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=20))
def test_decode_matches_reference_tokenizer(codec, ids):
    decoded = codec.decode(np.array(ids, np.int32), np.array([0, len(ids)]))
    assert decoded == [REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)]


def test_full_cache_does_not_affect_encoding(codec, monkeypatch):
    monkeypatch.setattr(encoders, "CACHED_RUNS", 8)
    for text in EDGE_CASE_TEXTS[1:] * 2:
        assert encode_batch(codec, [text]) == [reference_token_ids(text)]


def test_text_is_not_split_when_tokenizer_merges_across_whitespace():
    vocabulary = {token: id_ for id_, token in enumerate(["e", " ", "o", "e ", "e o"])}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("e", " "), ("e ", "o")]))
    assert encode_batch(
        encoders.library_encoder(tokenizer.to_str().encode()), ["e o"]
    ) == [[4]]


def test_overlapping_pairs_merge_left_to_right():
    merged_ids, word_indices = bpe.MergeTable(np.array([[0, 0, 1], [1, 0, 2]])).apply(
        np.zeros(8, int), np.array([0, 0, 0, 0, 0, 1, 2, 2])
    )
    assert (merged_ids.tolist(), word_indices.tolist()) == ([1, 2, 0, 1], [0, 0, 1, 2])


def test_rejects_unsupported_vocabularies(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), WORDS)
    with pytest.raises(ValueError, match="ranks before"):
        bpe.MergeTable(np.array([[1, 0, 2], [0, 0, 1]]))


def test_edge_case_rows_round_trip(spark):
    rows = edge_case_documents()
    encoded_df = bpe.encode(documents(spark, rows, "token_ids", "_given"), BYTES)
    assert_rows(
        encoded_df, [(doc_id, reference_token_ids(text)) for doc_id, text in rows]
    )
    assert_rows(
        bpe.decode(encoded_df, BYTES), [(doc_id, text or "") for doc_id, text in rows]
    )
    assert bpe.round_trip(documents(spark, []), BYTES).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, [64, None, -1, 99_999, 65])]
    encoded_df = literal_frame(spark, rows, "doc_id long, token_ids array<int>")
    assert_rows(bpe.decode(encoded_df, BYTES), [(1, ""), (2, "ab")])


def test_sample_corpus_matches_reference(spark, medium, sample_texts):
    expected = [
        (
            doc_id,
            len(ids := reference_token_ids(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in sample_texts
    ]
    assert_rows(queries.bpe_round_trip(spark, medium), expected)
