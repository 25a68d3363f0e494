"""Naive reference implementations of the operators, and synthetic texts for testing them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

from tillhouse.operators.frames import literal_frame

_SYLLABLES = "ka lo mi ne pu ra si tu vé zö an er ing on".split()

# Synthetic texts that tend to break tokenizers and splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "it's  they'll   we'd\n\nThey're\n\n indented\r\nend ",
    "a\u00a0 b \u00a0c \u2003d\u3000 e \u0085f \x1cg\x00h \u180ei",
    "a  <|endoftext|>b\n\n<|endoftext|> <|startoftext|><s> </s> <unk> <|endoftext",
    "İstanbul ΟΔΟΣ ΟΔΟΣ. e\u0301 \u0301x ﬁ ▁x \ufeff 😀𝕏 漢字かな 12345 3.14",
    "a" * 301 + " " * 77 + "=" * 130 + "\n" * 9,
]


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def edge_case_documents(long_doc_words: int = 30_000) -> list[tuple]:
    """Return rows with edge-case and long texts, null and extreme ids, and duplicate rows and ids."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(1, long_doc_words)),
        (-(2**63), generate_text(2, 70)),
    ]
    rows += [(60, generate_text(3, 60))] * 2 + [(60, generate_text(4, 60))]
    return rows + [
        (None, generate_text(5, 60)),
        (None, None),
        (2**63 - 1, generate_text(6, 60)),
    ]


def documents(spark, rows, *conflicting_cols: str):
    """Build a DataFrame of (id, text) rows, with extra columns to test operator name collisions."""
    df = literal_frame(spark, rows, "doc_id long, text string")
    extra_cols = ("key", "`a.b`", *conflicting_cols)
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in extra_cols)
    ).repartition(3)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def base_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def near_duplicate_rows(
    rows: list[tuple], shingle_words: int, similarity_percent: int
) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        return {tuple(words[i : i + shingle_words]) for i in starts}

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    components = {doc_id: doc_id for doc_id, _ in rows}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets, 2):
        if (
            None not in (a, b)
            and components[a] != components[b]
            and (overlap := len(shingles_a & shingles_b))
        ):
            if 100 * overlap >= similarity_percent * (
                len(shingles_a) + len(shingles_b) - overlap
            ):
                low, high = sorted((components[a], components[b]))
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return [
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        curr_row = [i]
        for j, char_b in enumerate(b):
            curr_row.append(
                min(
                    prev_row[j] + (char_a != char_b),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, alphabet: str = "abé😀"
) -> str:
    for _ in range(n_edits):
        pos = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        n_inserted, n_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
    return text


def identifier_spans(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_terms = [
            digit * (i % 2 + 1) for i, digit in enumerate(extract_digits(value)[::-1])
        ]
        return (
            13 <= len(luhn_terms) <= 19
            and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
