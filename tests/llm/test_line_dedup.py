"""Test the edit-distance join against a brute-force comparison of each line with all earlier ones."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.plain import (
    documents,
    edit_distance,
    apply_random_edits,
    generate_text,
    sha256,
)
from tests.support import assert_rows, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.edit_distance import within_edits
from tillhouse.llm.line_dedup import LineMatchConfig, dedup_lines, drop_repeated_lines
from tillhouse.operators.frames import literal_frame


def reference_dedup(rows: list[tuple], config: LineMatchConfig) -> list[tuple]:
    def is_near_duplicate(line: str, other: str) -> bool:
        min_len, max_len = sorted((len(line), len(other)))
        allowed_edits = min(
            config.max_edits, max_len * config.max_edits // config.min_near_chars
        )
        is_candidate = (
            min_len >= config.min_chars and max_len - min_len <= allowed_edits
        )
        return is_candidate and edit_distance(line, other) <= allowed_edits

    seen, results = set(), []
    for doc_id, text in sorted(rows):
        match_types = []
        for line in (lines := text.split("\n")):
            is_exact_duplicate = len(line) >= config.min_chars and line in seen
            match_types.append(
                "copy"
                if is_exact_duplicate
                else any(is_near_duplicate(line, prev) for prev in seen) and "near"
            )
            seen.add(line)
        deduped_text = "\n".join(
            line for line, match_type in zip(lines, match_types) if not match_type
        )
        results.append(
            (
                doc_id,
                deduped_text,
                len(lines),
                match_types.count("copy"),
                match_types.count("near"),
            )
        )
    return results


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_edit_distance_matches_reference(spark, limit):
    rng = random.Random(limit)
    # The accented characters share a first or last byte, so byte-level trimming would split them.
    alphabet = "aaabéèũ😀😁"
    originals = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(3_000)
    ]
    pairs = [
        (a, apply_random_edits(a, rng.randint(0, limit + 3), rng, alphabet))
        for a in originals
    ]
    pairs_df = literal_frame(spark, pairs, "a string, b string")
    result = pairs_df.select("a", "b", within_edits(F.col("a"), F.col("b"), limit))
    assert_rows(result, [(a, b, edit_distance(a, b) <= limit) for a, b in pairs])


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "match",
    [LineMatchConfig(), LineMatchConfig(1, 5, 16), LineMatchConfig(3, tile_lines=1)],
)
def test_finds_all_near_duplicate_lines(spark, match):
    rng = random.Random(match.max_edits)
    originals = [generate_text(length, 30, 30)[:length] for length in range(4, 70, 3)]
    lines = [
        apply_random_edits(line, rng.randint(0, 4), rng)
        for line in originals
        for _ in range(12)
    ]
    prefix = "A long opening that very many lines have in common"
    lines += [f"{prefix} {n * n:x}" for n in range(70, 130)]
    random_suffix_lines = [
        prefix[:24] + "".join(rng.choices("cdefgh", k=44)) for _ in range(25)
    ]
    lines += random_suffix_lines + [
        apply_random_edits(line, rng.randint(1, 4), rng)
        for line in random_suffix_lines[:18]
    ]
    rng.shuffle(lines)
    rows = [(-i, "\n".join(lines[i : i + 6])) for i in range(0, len(lines), 6)]
    expected = reference_dedup(rows, match)
    assert sum(row[-1] for row in expected) > 40
    assert_rows(dedup_lines(documents(spark, rows), match), expected)


def test_edit_threshold_scales_with_longer_line(spark):
    cases = [(32, 2, 1), (33, 2, 1), (31, 2, 0), (26, 1, 1), (16, 1, 1), (15, 1, 0)]
    rows, expected = [], []
    for length, n_edits, n_near in cases:
        for pos in range(length - n_edits + 1):
            for order in (1, -1):
                line = sha256(str(len(rows)))[:length]
                expected.append((len(rows), n_near))
                rows.append(
                    (
                        len(rows),
                        "\n".join([line, line[:pos] + line[pos + n_edits :]][::order]),
                    )
                )
    assert_rows(
        dedup_lines(documents(spark, rows)).select("doc_id", "n_near"), expected
    )


def test_shared_prefix_does_not_cause_all_pairs_comparison(spark, event_log):
    """The 4,000 lines share one segment; tiling that hot key would shuffle eight million rows."""
    lines = [f"The same opening for all: {sha256(str(n))[:44]}" for n in range(4_000)]
    rows = list(enumerate([*lines, f"{lines[7][:40]}{lines[7][41:]}!"]))
    with event_log.recording():
        result = dedup_lines(documents(spark, rows), LineMatchConfig(tile_lines=4))
        assert_rows(result.where("n_near > 0").select("doc_id"), [(4_000,)])
    shuffle_records = event_log.per_task(
        "Shuffle Write Metrics", "Shuffle Records Written"
    ).values()
    assert sum(map(sum, shuffle_records)) < 100 * len(rows)


def test_handles_edge_case_rows(spark):
    shared_line = "A line that several documents share."
    long_line = generate_text(1, 20_000, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (None, f"{shared_line}\n"),
        (3, f"ok\n\n{shared_line}\nok"),
        *[(4, f"{long_line}\n{long_line}")] * 2,
        (4, "Another text under the same id."),
        (5, f"x{long_line}y\n{long_line}xyz"),
    ]
    docs = documents(spark, rows, "line", "lines", "staying", "n_near")
    expected_texts = [
        None,
        "",
        f"{shared_line}\n",
        "ok\n\nok",
        long_line,
        long_line,
        rows[6][1],
        f"{long_line}xyz",
    ]
    counts = [
        (0, 0, 0),
        (1, 0, 0),
        (2, 0, 0),
        (4, 1, 0),
        *[(2, 1, 0)] * 2,
        (1, 0, 0),
        (2, 0, 1),
    ]
    assert_rows(
        dedup_lines(docs),
        [(r[0], text, *n) for r, text, n in zip(rows, expected_texts, counts)],
    )
    retained_rows = [
        (row[0], text, *["extra"] * 6)
        for row, text in zip(rows, expected_texts)
        if row[0] != 3
    ]
    assert_rows(drop_repeated_lines(docs), retained_rows)


def test_handles_empty_table(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_deduplicates_sample_corpus_without_python_udfs(
    spark, medium, sample_texts, capsys
):
    result = queries.deduplicated_lines(spark, medium)
    rows = collect_rows(result)
    input_lines = {
        line for _, text in sample_texts for line in text.split("\n") if len(line) >= 10
    }
    output_lines = [
        line for _, text, *_ in rows for line in text.split("\n") if len(line) >= 10
    ]
    assert (
        len(output_lines)
        == len(set(output_lines))
        == len(input_lines) - sum(row[-1] for row in rows)
    )
    result.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
