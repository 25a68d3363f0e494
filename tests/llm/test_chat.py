"""Windows by hand and in round trips. All conversations in this file are made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.plain import EDGE_CASE_TEXTS, generate_text, sha256
from tests.support import assert_rows, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.chat import WindowBudget, digest_windows, format_conversations
from tillhouse.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render_turn,
)
from tillhouse.llm.corpus import read_table, tokenizer_path
from tillhouse.operators.frames import literal_frame

TOKENIZER = tokenizer_path(queries.BYTE_TOKENIZER)
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]

text_fragments = st.sampled_from(
    [*CONTROL_STRINGS, "\\", "<", "[", "/s>", "INST]", "\n", "a", "user"]
)
adversarial_texts = st.lists(text_fragments, max_size=8).map("".join)


def table(spark, rows):
    df = literal_frame(spark, rows, "conv_id long, turn long, role string, text string")
    extra_cols = dict.fromkeys(["section", "position", "conversation"], F.lit("extra"))
    return df.withColumns(extra_cols).repartition(3)


def reference_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return digests


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.tuples(adversarial_texts, adversarial_texts), max_size=3))
def test_escaping_prevents_turn_injection(turns):
    formatted = "".join(piece for turn in turns for piece in render_turn(*turn))
    assert list(parse_turns(formatted)) == turns
    assert not any(
        marker in escape(text) for _, text in turns for marker in CONTROL_STRINGS
    )


def test_ordinary_text_is_not_escaped():
    assert escape(r"a[i] <b> \n </s>") == r"a[i] <b> \n <\/s>"


def test_window_spans_match_hand_computed_values():
    token_offsets = np.cumsum([0, 10, 30, 30, 20, 25, 60, 200, 5])
    spans = WindowBudget(100, history_turns=2, history_tokens=45).spans(
        token_offsets, pinned=1, first=0
    )
    assert [(context_turns, list(new_turns)) for context_turns, new_turns in spans] == [
        ([], [0, 1, 2, 3]),
        ([0, 3], [4]),
        ([0, 4], [5]),
        ([0], [6]),
        ([0], [7]),
    ]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("opening", ["system", "user"])
def test_multi_section_conversation_preserves_context_and_loss_masks(spark, opening):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(str(TOKENIZER))
    roles = [opening, *rng.choices(["user", "assistant", "system"], k=160)]
    turns = [
        (role, generate_text(n, rng.randint(1, 6))) for n, role in enumerate(roles)
    ]
    rows = [(7, n, *turn) for n, turn in enumerate(turns)] + [
        (8, 0, "user", "A short one")
    ]
    budget = WindowBudget(
        tokens=180, history_turns=2, history_tokens=90, section_turns=20
    )
    windows = format_conversations(table(spark, rows), TOKENIZER, budget)
    assert_rows(digest_windows(windows).select(DIGEST_COLUMNS), reference_digests(rows))

    for window in windows.filter("conv_id = 7 AND first_turn > 0").collect():
        context = (
            turns[: opening == "system"]
            + turns[window.first_turn - 2 : window.first_turn]
        )
        assert list(parse_turns(window.text))[: window.n_repeated] == context
        assert (
            len(window.token_ids) <= 180
            and tokenizer.decode(window.token_ids) == window.text
        )
        for start, end, first_token, end_token in window.loss_mask:
            assert (
                tokenizer.decode(window.token_ids[first_token:end_token])
                == window.text[start:end]
            )


def test_handles_edge_case_rows(spark):
    rows = [(1, n // 2, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, 0, "system", "alone"),
        (None, None, None, None),
        (None, 1, "[ROLE]", "</s>"),
    ]
    rows += [(3, 0, "user", "same")] * 2 + [
        (3, None, "assistant", generate_text(1, 30_000))
    ]
    windows = format_conversations(table(spark, rows), TOKENIZER)
    assert_rows(digest_windows(windows).select(DIGEST_COLUMNS), reference_digests(rows))
    assert_rows(windows.filter("over_budget").select("conv_id", "first_turn"), [(3, 2)])
    assert digest_windows(format_conversations(table(spark, []), TOKENIZER)).isEmpty()


def test_sample_conversations_match_reference(spark, medium):
    digests = digest_windows(queries.chat_windows(spark, medium)).select(DIGEST_COLUMNS)
    assert_rows(
        digests,
        reference_digests(collect_rows(read_table(spark, medium, "conversations"))),
    )
