"""Test PII detection against reference patterns, and disclosure scoring on known associations.

All addresses, numbers and names in this file are synthetic.
"""

import math
import random

import pytest

from tests.llm.plain import (
    documents,
    identifier_spans,
    edge_case_documents,
    generate_text,
    sha256,
)
from tests.support import assert_rows, collect_rows
from tillhouse.llm import pii, queries


def run_sanitise(spark, texts: list[str], policy=pii.DisclosurePolicy()) -> list[tuple]:
    rows = sorted(
        collect_rows(pii.sanitise(documents(spark, list(enumerate(texts))), policy))
    )
    return [([tuple(span.values()) for span in spans], text) for _, spans, text in rows]


@pytest.fixture(scope="module")
def telling_corpus() -> list[str]:
    """Build a corpus where two terms reveal an email; one shares a stem with an unrelated word."""
    template = "{} Kowalczyk, the zymurgist, at JK@mail.example {}"
    mentions = [
        template.format(generate_text(n, 3), generate_text(-n, 3)) for n in range(1, 21)
    ]
    duplicates = ["Quux is all that copies have next to 10.0.0.1"] * 9
    # The background documents also contain the filler words that surround the mentions.
    background = [f"the kowtow {generate_text(n, 40)}" for n in range(300)]
    background.append("Quux is all that copies have next to it")
    return [*mentions, "İ😀 ask the ZYMURGIST", *duplicates, *background]


def test_identifier_spans_match_reference_on_edge_cases(spark):
    rng = random.Random(10)
    fragments = [
        *"aé😀@..-_+() 01",
        *"25 255 256 x@y.z 4111111111111111 +1 1.2.3.4".split(),
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1_500)
    ]
    cases = [
        "a@b.c_d@e.f",
        "0000255.1.1.1.1.1.1.1",
        "4111-1111 1111 1111",
        "+1 (234) 567-8901.",
    ]
    rows = [*edge_case_documents(), *enumerate(fuzz_texts + cases, 100)]
    docs = documents(spark, rows, "spans", "term", "verdicts", "document")
    actual = collect_rows(pii.sanitise(docs, pii.DisclosurePolicy(threshold=2)))
    spans = [
        (doc_id, [tuple(span.values()) for span in spans])
        for doc_id, spans, _ in actual
    ]
    assert sorted(spans, key=str) == sorted(
        ((d, identifier_spans(t)) for d, t in rows), key=str
    )


def test_long_repetitive_inputs_run_in_linear_time(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "é 1.2.3.4;" * 30_000,
    ]
    expected = [*texts[:2], "[EMAIL]", "[REMOVED] [IP];" * 30_000]
    assert [text for _, text in run_sanitise(spark, texts)] == expected


def test_redacts_overlapping_spans_and_names(spark):
    texts = [
        "😀 +4222222222222 or 1.2.3.4@x.example\ufeff!",
        "Ask ANN Lee, not Ann Leeds.",
    ]
    texts.append("Ask Ann in Leeds or not.")
    assert run_sanitise(spark, texts, pii.DisclosurePolicy(names=["Ann Lee"])) == [
        (identifier_spans(texts[0]), "😀 [PHONE] or [EMAIL]\ufeff!"),
        ([("name", 4, 11)], "Ask [NAME], not Ann Leeds."),
        ([], texts[2]),
    ]


def test_generalises_term_unique_to_single_mention(spark):
    actual = run_sanitise(
        spark, ["Write to Wrigley at w@mail.example", "Write to us at once"]
    )
    assert [text for _, text in actual] == [
        "Write to Wri* at [EMAIL]",
        "Write to us at once",
    ]


def test_disclosure_is_pmi_normalised_by_entity_information(spark, telling_corpus):
    terms = pii.revealing_terms(documents(spark, list(enumerate(telling_corpus))))
    prior = 20 / len(telling_corpus)
    partial_score = math.log(20 / 21 / prior) / -math.log(prior)
    expected = {
        "kowalczyk": 1.0,
        "at": 1.0,
        "at*": 1.0,
        "zymurgist": partial_score,
        "zym*": partial_score,
    }
    assert_rows(
        terms.select("entity", "term", "disclosure"),
        [("email:jk@mail.example", *term_score) for term_score in expected.items()],
    )


@pytest.mark.parametrize("broadcast_terms", [0, 1_000])
def test_revealing_terms_are_generalised_or_removed(
    spark, telling_corpus, monkeypatch, broadcast_terms
):
    monkeypatch.setattr(pii, "_BROADCAST_TERMS", broadcast_terms)
    actual = run_sanitise(spark, telling_corpus)
    assert (
        actual[0][1]
        == f"{generate_text(1, 3)} Kow*, the [REMOVED], [REMOVED] [EMAIL] {generate_text(-1, 3)}"
    )
    assert [span[0] for span in actual[0][0]] == [
        "email",
        "generalised",
        "removed",
        "removed",
    ]
    assert actual[20] == ([("removed", 11, 20)], "İ😀 ask the [REMOVED]")
    assert actual[21][1] == "[REMOVED] " * 8 + "[IP]"
    assert actual[30:] == [([], text) for text in telling_corpus[30:]]


@pytest.mark.usefixtures("like_a_cluster")
def test_terms_are_counted_regardless_of_position(spark):
    """One term is always far from the email, one is sometimes far, and one also occurs in it."""
    filler = " ".join(f"word{n}" for n in range(30))
    near = f"Kowalczyk {filler} Janek zymurgist janek@mail.example"
    far = f"Kowalczyk zymurgist {filler} janek@mail.example"
    actual = [
        text for _, text in run_sanitise(spark, [near] * 12 + [far] * 8 + [filler] * 80)
    ]
    assert actual[:12] == [f"[REMOVED] {filler} [REMOVED] [REMOVED] [EMAIL]"] * 12
    assert actual[12:] == [f"[REMOVED] [REMOVED] {filler} [EMAIL]"] * 8 + [filler] * 80


@pytest.mark.usefixtures("like_a_cluster")
def test_redacts_duplicated_signature_without_affecting_other_documents(spark):
    others = ["Kowalczyk street", "street 10.0.0.1", *["kowtow street"] * 300]
    actual = [
        text
        for _, text in run_sanitise(
            spark, ["Kowalczyk, jk@mail.example"] * 100 + others
        )
    ]
    assert actual == ["Kow*, [EMAIL]"] * 100 + [others[0], "street [IP]", *others[2:]]


def test_contact_list_avoids_entity_term_cross_product(spark, event_log):
    contact_list = " ".join(f"name{n} box{n}@mail.example" for n in range(1_000))
    with event_log.recording():
        actual = run_sanitise(spark, [contact_list, "name"])
    assert [text for _, text in actual] == [
        " ".join(["[REMOVED] [EMAIL]"] * 1_000),
        "name",
    ]
    stages = event_log.per_task(
        "Shuffle Write Metrics", "Shuffle Records Written"
    ).values()
    assert sum(map(sum, stages)) < 50_000


def test_empty_table(spark):
    assert pii.sanitise(documents(spark, [])).isEmpty()


def test_sample_corpus(spark, medium, sample_texts):
    expected, serialised_spans = [], {}
    for doc_id, text in sample_texts:
        spans = identifier_spans(text)
        serialised_spans[doc_id] = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in pii.BASE_KINDS]
        expected.append((doc_id, *counts, sha256(serialised_spans[doc_id])))
    actual = queries.personal_data(spark, medium).toArrow()
    assert_rows(actual.drop_columns("spans"), expected)
    for doc_id, spans in collect_rows(actual.select(["doc_id", "spans"])):
        assert spans.startswith(serialised_spans[doc_id]) and bool(spans) == bool(
            serialised_spans[doc_id]
        )
