"""Format conversations as training windows that fit a token budget.

Prefix sums of the turns' token counts determine how many whole turns fit in each window. Later
windows start with the conversation's system turn and a short history, as context only: the loss
mask covers each assistant message in exactly one window.

Very long conversations are split into sections that are formatted by separate tasks. The system
turn and the preceding turns are replicated to each section, so splitting affects only where the
window boundaries fall.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import SLICE_BYTES, lengths_to_offsets, groups, slice_batches
from tillhouse.llm.chat_template import parse_turns, render_turn, unescape
from tillhouse.llm.corpus import materialise, materialise_with_metric, normalised_text
from tillhouse.llm.encoders import RunEncoder, library_encoder
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import repartition_for_fan_out, join_parents
from tillhouse.operators.ordering import row_number, with_ordered_scans
from tillhouse.operators.workers import Batches, map_batches

_WINDOW_SCHEMA = """
    conv_id long, first_turn long, n_repeated int, text string, token_ids array<int>,
    loss_mask array<struct<start: int, end: int, first_token: int, end_token: int>>,
    over_budget boolean
"""
_DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_windows long
"""
_DIGESTS_PER_BATCH = 1_000


@dataclass(frozen=True)
class WindowBudget:
    tokens: int = 2_048
    history_turns: int = 2
    history_tokens: int = 768
    """A window's repeated history is capped by both ``history_turns`` and ``history_tokens``."""
    section_turns: int = 256

    def __post_init__(self):
        if self.tokens < 1 or not 0 <= self.history_turns < self.section_turns:
            raise ValueError(
                "the budget must be positive, and the history shorter than a section"
            )

    def spans(
        self, offsets: np.ndarray, pinned: int, first: int
    ) -> Iterator[tuple[list[int], range]]:
        """Yield the indices of each window's repeated and new turns, starting at turn ``first``.

        ``offsets[n]`` is the number of tokens before turn ``n``. Every window starts with the first
        ``pinned`` turns. History is trimmed to make room for a window's first new turn.
        """
        while first < len(offsets) - 1:
            start = max(first, pinned)
            capacity = self.tokens - offsets[pinned]
            next_end = offsets[min(start + 1, len(offsets) - 1)]
            earliest = np.searchsorted(
                offsets, max(offsets[start] - self.history_tokens, next_end - capacity)
            )
            history_start = min(
                max(earliest, start - self.history_turns, pinned), start
            )
            max_end = (
                np.searchsorted(
                    offsets, offsets[history_start] + capacity, side="right"
                )
                - 1
            )
            end = min(max(max_end, start + 1), len(offsets) - 1)
            yield [*range(min(pinned, first)), *range(history_start, start)], range(
                first, end
            )
            first = end


def format_conversations(
    conversations: DataFrame,
    tokenizer: Path | str,
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    - ``first_turn`` is the zero-based position of the window's first new turn, and its sort key.
    - ``n_repeated`` counts the leading context turns: the conversation's initial system turn, if
      any, and the history.
    - ``text`` is rendered with ``chat_template``, and ``token_ids`` is its encoding. Delimiters and
      message texts are tokenized separately.
    - ``loss_mask`` holds the span of each new assistant message, in code points and in tokens.
    - ``over_budget`` flags a window whose only new turn does not fit. Turns are never truncated.

    Null texts and roles are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Turns are ordered by ``turn`` with nulls last, then by role and text; duplicate
    rows are kept as separate turns. Empty input gives empty output, and other columns are ignored.
    """
    turns = conversations.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        F.struct(F.col("turn").isNull(), F.col("turn").cast("long")).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        normalised_text(),
    )
    sections = repartition_for_fan_out(
        _assign_sections(turns, budget), "conversation", "section"
    )
    sorted_df = sections.sortWithinPartitions(
        "conversation", "section", "position", "turn", "role", "text"
    ).select("conversation.conv_id", "section", "is_context", "role", "text")
    return map_batches(
        sorted_df,
        partial(_format_batches, Path(tokenizer).read_bytes(), budget),
        _WINDOW_SCHEMA,
    )


def digest_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and compute per-conversation counts and checksums for auditing.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the unescaped text under the loss mask. Hashing is sequential, so a conversation's
    windows are streamed through a single task, which keeps only a few in memory at a time.
    """
    projected_df = windows.select(
        "conv_id", "first_turn", "n_repeated", "text", "loss_mask"
    )
    sorted_df = repartition_for_fan_out(projected_df, "conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_batches(sorted_df, _digest_batches, _DIGEST_SCHEMA)


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a ``section``, and replicate turns that later sections need as context."""
    size = budget.section_turns
    position = F.col("position")
    defaults = {"position": F.lit(0), "section": F.lit(0), "is_context": F.lit(False)}
    lengths = turns.groupBy("conversation").agg(F.count("*").alias("length"))
    long_convs, n_long = materialise_with_metric(
        lengths.filter(F.col("length") > size), F.count("*")
    )
    if not n_long:
        return turns.withColumns(defaults)

    short_df = join_parents(turns, long_convs, "conversation", "left_anti").withColumns(
        defaults
    )
    long_df = materialise(join_parents(turns, long_convs, "conversation"))
    long_df = with_ordered_scans(
        long_df, ["turn", "role", "text"], ["conversation"], position=row_number()
    )
    base_section = F.floor(position / size)
    last_section = F.floor((F.col("length") - 1) / size)
    end_section = (
        F.when((position == 0) & (F.col("role") == "system"), last_section)
        .when(
            position % size >= size - budget.history_turns,
            F.least(base_section + 1, last_section),
        )
        .otherwise(base_section)
    )
    long_df = (
        long_df.withColumn("position", position - 1)
        .withColumn("section", F.explode(F.sequence(base_section, end_section)))
        .withColumn("is_context", F.col("section") != base_section)
    )
    return union_all([short_df, long_df.drop("length")])


def _format_batches(
    definition: bytes, budget: WindowBudget, batches: Batches
) -> Iterator:
    windows, buffered_chars = [], 0
    for turns in groups(batches, ["conv_id", "section"]):
        for window in _build_windows(turns, library_encoder(definition), budget):
            windows.append(window)
            buffered_chars += len(window[3])
            if buffered_chars >= SLICE_BYTES:
                yield zip(*windows)
                windows, buffered_chars = [], 0
    if windows:
        yield zip(*windows)


def _build_windows(
    turns: list[dict], encoder: RunEncoder, budget: WindowBudget
) -> Iterator[tuple]:
    """Yield the windows of one section. Each turn has three segments: prefix, text and suffix."""
    segments = [
        segment for turn in turns for segment in render_turn(turn["role"], turn["text"])
    ]
    ids, offsets = encoder.encode(pa.array(segments, pa.large_string()))
    n_context = sum(turn["is_context"] for turn in turns)
    has_first_turn = turns[0]["section"] == 0 or n_context > budget.history_turns
    pinned = int(has_first_turn and turns[0]["role"] == "system")
    first_position = turns[0]["section"] * budget.section_turns - n_context

    for repeated_turns, new_turns in budget.spans(offsets[::3], pinned, n_context):
        segment_idx = [
            3 * turn + part
            for turn in (*repeated_turns, *new_turns)
            for part in range(3)
        ]
        char_offsets = lengths_to_offsets(
            [len(segments[i]) for i in segment_idx]
        ).tolist()
        token_offsets = lengths_to_offsets(np.diff(offsets)[segment_idx]).tolist()
        targets = [
            3 * position + 1
            for position, turn in enumerate(new_turns, len(repeated_turns))
            if turns[turn]["role"] == "assistant"
        ]
        yield (
            turns[0]["conv_id"],
            first_position + new_turns.start,
            len(repeated_turns),
            "".join(segments[i] for i in segment_idx),
            np.concatenate([ids[offsets[i] : offsets[i + 1]] for i in segment_idx]),
            [
                (
                    char_offsets[i],
                    char_offsets[i + 1],
                    token_offsets[i],
                    token_offsets[i + 1],
                )
                for i in targets
            ],
            token_offsets[-1] > budget.tokens,
        )


def _digest_batches(batches: Batches) -> Iterator:
    rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
    digests = []
    for conv_id, windows in groupby(rows, itemgetter("conv_id")):
        digests.append((conv_id, *_digest_conversation(windows)))
        if len(digests) == _DIGESTS_PER_BATCH:
            yield zip(*digests)
            digests = []
    if digests:
        yield zip(*digests)


def _digest_conversation(windows: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = n_windows = 0
    for window in windows:
        n_windows += 1
        n_chars += len(window["text"])
        for role, text in list(parse_turns(window["text"]))[window["n_repeated"] :]:
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_mask"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_chars += len(target)
            loss_hash.update(target.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        n_windows,
    )
