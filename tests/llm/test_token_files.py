"""Test Simple-8b known values and round trips, and token shards against the tokenizers library."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.plain import documents, edge_case_documents
from tests.support import assert_rows
from tillhouse.llm import queries, simple8b
from tillhouse.llm.corpus import tokenizer_path
from tillhouse.llm.token_files import read_tokens, write_tokens

WORD_TOKENIZER_PATH = tokenizer_path(queries.WORD_TOKENIZER)


def expected_documents(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(WORD_TOKENIZER_PATH))
    rows = sorted(rows, key=lambda row: zlib.crc32((row[1] or "").encode()))
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0))
    ids = [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch([text or "" for _, text in rows])
    ]
    return list(
        zip((doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0), ids)
    )


def test_pack_matches_hand_computed_words():
    values = np.array([0] * 240 + [1, 2, 3, 4, 4_095] + [2**31], np.uint32)
    words, starts = simple8b.pack(values)
    assert words.tolist() == [0, 0xB_FFF_004_003_002_001, 0xF << 60 | 2**31]
    assert starts.tolist() == [0, 240, 245]


@pytest.mark.parametrize("selector", range(15))
def test_each_selector_fills_one_word(selector):
    values = np.full(
        simple8b.COUNTS[selector], 2 ** simple8b.BITS[selector] - 1, np.uint32
    )
    (word,), _ = simple8b.pack(values)
    assert word >> 60 == selector


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=6))
def test_pack_unpack_round_trip(runs):
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 2**bits, count) for bits, count in [(0, 0), *runs]]
    values = np.concatenate(parts).astype(np.uint32)
    assert simple8b.unpack(simple8b.pack(values)[0]).tolist() == values.tolist()


def test_rare_ids_are_escaped_and_blocks_decode_independently():
    ids = (np.random.default_rng(1).zipf(1.1, 40_000) * 7_919 % 50_000).astype(np.int32)
    packed = simple8b.PackedIds.of(ids)
    assert len(packed.escaped) and packed.ids().tolist() == ids.tolist()
    assert len(packed.words) < len(ids) / 4.9
    for block, start in enumerate(range(0, len(ids), simple8b.BLOCK_IDS)):
        assert (
            packed.ids(block, block + 1) == ids[start : start + simple8b.BLOCK_IDS]
        ).all()


@pytest.mark.usefixtures("like_a_cluster")
def test_edge_cases_round_trip_in_order_and_corruption_is_detected(spark, target):
    rows = edge_case_documents()
    write_tokens(
        documents(spark, rows, "start", "part"), WORD_TOKENIZER_PATH, target, end_id=2
    )
    shards = sorted(Path(target, "shards").iterdir())
    assert len(shards) > 1
    # Simulate a partial file left by a task whose executor was lost.
    shards[0].with_stem("000000-lost").write_bytes(shards[0].read_bytes()[:-9])
    assert_rows(read_tokens(spark, target), expected_documents(rows))

    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), WORD_TOKENIZER_PATH, target, end_id=2)
    shards[-1].write_bytes(shards[-1].read_bytes()[:-1])
    with pytest.raises(Exception, match="cut off or altered"):
        read_tokens(spark, target).collect()


def test_empty_table_and_incomplete_output(spark, target):
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, target)
    write_tokens(documents(spark, []), WORD_TOKENIZER_PATH, target, end_id=2)
    assert read_tokens(spark, target).isEmpty()


def test_sample_corpus(spark, medium, sample_texts):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected_documents(sample_texts)
    ]
    assert_rows(queries.token_shards(spark, medium), expected)
