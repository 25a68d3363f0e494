"""Redact personal data and the terms that could be used to re-identify it.

Protected entities are the identifiers in the texts, plus any names the caller supplies. Redacting
them is not enough if another term in the same documents still reveals one. Following Sánchez
and Batet (2016), corpus statistics measure how much a term ``t`` discloses about an entity ``c``::

    PMI(c; t) / IC(c)  =  log(p(c | t) / p(c)) / -log(p(c))

This is 0 for an unrelated term and 1 for one that never occurs without the entity. A term above the
threshold is generalised to its prefix, or removed if the prefix also discloses too much. This always
applies to documents that mention the entity, and to all others subject to
``DisclosurePolicy.min_contexts``. Counts cover every document, using only DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    join_annotations,
    doc_id,
    row_key,
    materialise,
    materialise_with_metric,
    normalised_text,
)
from tillhouse.llm.expressions import let, powers_of_two, prefix_scan
from tillhouse.llm.pii_patterns import (
    IDENTIFIERS,
    TERM_CHARS,
    Identifier,
    find_matches,
    named_entities,
)
from tillhouse.operators.joins import join_parents

GENERALISED, REMOVED = "generalised", "removed"
BASE_KINDS = [identifier.kind for identifier in IDENTIFIERS]

_TERM_PATTERN = f"[{TERM_CHARS}]+"
# Maximum number of terms to broadcast. At one hash and one flag per term, this is about 50 MB.
_BROADCAST_TERMS = 1_000_000


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for which entities are protected and when a term counts as revealing one."""

    threshold: float = 0.95
    window: int = 10
    """Number of terms on each side of a mention that form its context. Only used to deduplicate
    mentions: co-occurrence with the entity is counted across the whole document."""
    min_contexts: int = 3
    """Distinct contexts in which a term must co-occur with an entity to also be redacted in
    documents without it. Duplicates count once, so chance co-occurrences do not over-redact."""
    stem_chars: int = 3
    names: Sequence[str] = ()

    @property
    def identifiers(self) -> list[Identifier]:
        return [*IDENTIFIERS, *([named_entities(self.names)] if self.names else [])]

    def generalisation(self, term: Column) -> Column:
        return F.concat(F.substring(term, 1, self.stem_chars), F.lit("*"))


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``doc_id``, the detected ``spans`` and the sanitised ``text`` for each row.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points of the original text.
    Spans are ordered by kind (email, ip, card, phone, name, generalised, removed), then by start.
    A generalised term is replaced by a prefix such as ``kow*``, and any other span by a placeholder
    such as ``[EMAIL]``. Spans of different kinds may overlap, but a term inside an identifier is
    not listed.

    Null text is treated as empty and has no spans. Each input row produces one output row and
    counts as a document, even if its id is null or duplicated. Texts are searched in full, empty
    input produces empty output, and other columns are ignored.
    """
    joined, annotation_col = join_annotations(docs, _find_terms_to_redact(docs, policy))
    joined = joined.select(
        doc_id(), normalised_text(), F.col(annotation_col).verdicts.alias("verdicts")
    )
    text = F.col("text")
    by_kind = [
        _as_spans(identifier.kind, identifier.find(text))
        for identifier in policy.identifiers
    ]
    spans = let(
        F.concat(*by_kind),
        lambda id_spans: _with_term_spans(id_spans, text, F.col("verdicts")),
    )
    annotated = joined.select("doc_id", "text", spans.alias("spans"))
    return annotated.select(
        "doc_id", "spans", _replace_spans(text, F.col("spans"), policy).alias("text")
    )


def revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each ``term`` and ``entity`` pair whose ``disclosure`` reaches the threshold with
    enough evidence to redact the term in all documents.

    Terms are lowercased runs of letters and digits; generalisations count as terms too.
    Probabilities are fractions of documents. A generalisation takes the frequency of its most
    common term, which can overestimate its disclosure but never underestimates it. Terms that only
    occur inside identifiers are redacted with them and are not listed.
    """
    stats = _EntityTermStats(docs, policy)
    pairs = stats.pairs.filter("is_established")
    entity_terms = join_parents(
        stats.entities.select("entity", "circle"), pairs, "circle"
    )
    return entity_terms.drop("circle", "is_established")


class _EntityTermStats:
    """Co-occurrence statistics for entities and the terms in documents that mention them.

    Entities with the same evidence share a group key, ``circle``, and are scored once. This avoids
    cross joining a long list of addresses with its own terms. ``entities`` maps each entity to its
    group, and ``pairs`` holds each term and group whose disclosure reaches the threshold.
    """

    def __init__(self, docs: DataFrame, policy: DisclosurePolicy):
        self._mentioning = entity_docs = materialise(_mentioning(docs, policy))
        mentions = entity_docs.select("document", F.inline("mentions"))
        self.entities, max_entity_freq = materialise_with_metric(
            _group_entities(mentions, policy), F.max("with_entity")
        )
        # The context count is only compared with min_contexts, so keep that many per document.
        contexts = F.slice(
            F.sort_array(F.collect_set("context")), 1, max(policy.min_contexts, 1)
        )
        self._members = members = materialise(
            join_parents(mentions, self.entities, "entity")
            .withColumn(
                "context", F.when(F.col("is_varied"), F.col("context")).otherwise(0)
            )
            .groupBy("document", "circle", "with_entity")
            .agg(contexts.alias("contexts"))
        )

        num_docs = max(docs.count(), 1)
        term_doc_freq = F.col("with_term")

        def can_reveal(entity_freq: Column) -> Column:
            """Check if a term could reach the threshold by occurring in all the entity's documents."""
            return (
                term_doc_freq
                <= num_docs * (entity_freq / num_docs) ** max(policy.threshold, 0) + 1
            )

        frequencies = _document_frequencies(docs, entity_docs, policy)
        rare_terms = materialise(frequencies.filter(can_reveal(F.lit(max_entity_freq))))
        forms = F.array_union(
            "terms", F.transform("terms", lambda t: policy.generalisation(t))
        )
        doc_terms = entity_docs.select("document", F.explode(forms).alias("term"))
        doc_terms = join_parents(doc_terms, rare_terms, "term")
        cooccurrences = doc_terms.join(members, "document").filter(
            can_reveal(F.col("with_entity"))
        )

        prior = F.col("with_entity") / num_docs
        posterior = F.least(F.col("with_both") / term_doc_freq, F.lit(1.0))
        disclosure = F.try_divide(F.log2(posterior) - F.log2(prior), -F.log2(prior))
        is_established = (F.col("contexts") >= policy.min_contexts) | (posterior == 1)
        self.pairs = materialise(
            cooccurrences.select(
                "*", F.posexplode("contexts").alias("place", "context")
            )
            .groupBy("term", "circle", "with_entity", "with_term")
            .agg(
                F.count_if(F.col("place") == 0).alias("with_both"),
                F.count_distinct("context").alias("contexts"),
            )
            .withColumns({"disclosure": disclosure, "is_established": is_established})
            .filter(F.col("disclosure") >= policy.threshold)
            .drop("contexts")
        )

    def beside_entities(self, pairs: DataFrame) -> DataFrame:
        """Join each pair to the ``key`` of every document containing its term and entity group."""
        doc_terms = self._mentioning.select(
            "key", "document", F.explode("terms").alias("term")
        )
        matched = join_parents(doc_terms, pairs, "term")
        return matched.join(self._members, ["document", "circle"], "left_semi")


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)


def _fold_case(text: Column) -> Column:
    """Lowercase text and normalise final sigma, so a term's form is independent of what follows."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _distinct_terms(text: Column) -> Column:
    return F.array_distinct(_extract_terms(_fold_case(text)))


def _explode_distinct_terms() -> Column:
    return F.explode_outer(_distinct_terms(normalised_text())).alias("term")


def _mentioning(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return one row per ``document`` that has ``mentions`` (entity and context pairs), with its
    distinct ``terms`` and the ``enclosed`` subset that only occurs inside identifiers.
    """
    text, matches = F.col("text"), F.col("found")

    def find_mentions(identifier: Identifier) -> Column:
        def build_mention(match: Column) -> Column:
            before = F.reverse(_extract_terms(_fold_case(match.before)))
            after = _extract_terms(_fold_case(match.after))
            entity = F.concat(
                F.lit(f"{identifier.kind}:"), identifier.canonical(match.value)
            )
            window = F.concat(
                F.slice(before, 1, policy.window), F.slice(after, 1, policy.window)
            )
            mention = F.struct(
                entity.alias("entity"), F.xxhash64(window).alias("context")
            )
            # An empty kind makes the placeholder "[]", which does not introduce a new term.
            span = _as_span(F.lit(""), match).alias("span")
            return F.struct(mention.alias("mention"), span, match.value.alias("value"))

        return F.transform(identifier.find(text), build_mention)

    document = F.monotonically_increasing_id().alias("document")
    indexed_docs = docs.select(document, row_key(), normalised_text())
    all_mentions = F.array(F.concat(*map(find_mentions, policy.identifiers)))
    non_empty_mentions = F.explode(
        F.filter(all_mentions, lambda mentions: F.size(mentions) > 0)
    )
    id_terms = _distinct_terms(F.array_join(matches["value"], " "))
    other_terms = _extract_terms(
        _fold_case(_replace_spans(text, matches["span"], policy))
    )
    return indexed_docs.select("*", non_empty_mentions.alias("found")).select(
        "document",
        "key",
        matches["mention"].alias("mentions"),
        _distinct_terms(text).alias("terms"),
        F.array_intersect(
            _distinct_terms(text), F.array_except(id_terms, other_terms)
        ).alias("enclosed"),
    )


def _group_entities(mentions: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Assign each entity a group key, ``circle``.

    Entities with fewer than ``min_contexts`` contexts are grouped by their set of documents.
    """
    entities = mentions.groupBy("entity").agg(
        F.count_distinct("document").alias("with_entity"),
        (F.count_distinct("context") >= policy.min_contexts).alias("is_varied"),
        F.sum_distinct(F.xxhash64("document").cast("decimal(28, 0)")).alias(
            "documents"
        ),
    )
    doc_set_key = F.concat_ws(":", "with_entity", "documents")
    group_key = F.when(F.col("is_varied"), F.col("entity")).otherwise(doc_set_key)
    return entities.withColumn("circle", group_key).drop("documents")


def _document_frequencies(
    docs: DataFrame, entity_docs: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the document frequency ``with_term`` of each term that occurs outside identifiers."""
    occurrences = docs.select(
        _explode_distinct_terms(), F.lit(False).alias("is_enclosed")
    )
    occurrences = occurrences.union(
        entity_docs.select(F.explode("enclosed"), F.lit(True))
    )
    counts = occurrences.groupBy("term").agg(
        F.count_if(~F.col("is_enclosed")).alias("count"),
        F.count_if("is_enclosed").alias("enclosed"),
    )
    forms = F.explode(F.array("term", policy.generalisation(F.col("term"))))
    occurs_outside_ids = F.bool_or(F.col("count") > F.col("enclosed"))
    return (
        counts.select(forms.alias("term"), "count", "enclosed")
        .groupBy("term")
        .agg(F.max("count").alias("with_term"), occurs_outside_ids.alias("is_open"))
        .filter("is_open")
        .drop("is_open")
    )


def _find_terms_to_redact(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return each affected document's revealing term hashes and whether to generalise each term."""
    stats = _EntityTermStats(docs, policy)
    is_global = F.bool_or("is_established").alias("everywhere")
    revealing = materialise(stats.pairs.groupBy("term").agg(is_global))
    term = F.col("term")
    is_stem = F.col("term").endswith("*")
    stems = revealing.filter(is_stem).select(
        term.alias("stem"), F.lit(True).alias("reveals")
    )
    terms = revealing.filter(~is_stem).withColumn("stem", policy.generalisation(term))
    can_generalise = F.col("reveals").isNull() & (F.length(term) > policy.stem_chars)
    actions = join_parents(terms, stems, "stem", "left").select(
        "term",
        "everywhere",
        F.xxhash64(term).alias("hash"),
        can_generalise.alias("generalised"),
    )
    global_actions, global_count = materialise_with_metric(
        actions.filter("everywhere").select("hash", "generalised"), F.count("*")
    )
    local_actions = actions.filter(~F.col("everywhere"))
    local_actions = materialise(
        join_parents(stats.pairs.select("term", "circle"), local_actions, "term")
    )

    doc_terms = docs.select(row_key(), "text").select("key", _explode_distinct_terms())
    doc_terms = doc_terms.select("key", F.xxhash64("term").alias("hash"))
    if global_count <= _BROADCAST_TERMS:
        matched = doc_terms.join(F.broadcast(global_actions), "hash")
    else:
        matched = join_parents(doc_terms, global_actions, "hash")
    matched = matched.union(
        stats.beside_entities(local_actions).select(matched.columns)
    )
    sorted_actions = F.sort_array(F.collect_set(F.struct("hash", "generalised")))
    return materialise(matched.groupBy("key").agg(sorted_actions.alias("verdicts")))


def _as_span(kind: Column, match: Column) -> Column:
    return F.struct(kind.alias("kind"), *(match[f].alias(f) for f in ("start", "end")))


def _as_spans(kind: str, matches: Column) -> Column:
    return F.transform(matches, lambda match: _as_span(F.lit(kind), match))


def _lookup_term_action(verdicts: Column, steps: Column, term_hash: Column) -> Column:
    """Return a term's redaction action, or null if it has none.

    Uses binary search because ``verdicts`` can be large for a long text.
    """

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step
        return F.when(
            F.get(verdicts, next_index).hash <= term_hash, next_index
        ).otherwise(index)

    def get_action(index: Column) -> Column:
        kind = F.when(verdicts[index].generalised, GENERALISED).otherwise(REMOVED)
        return F.when(verdicts[index].hash == term_hash, kind)

    return F.aggregate(steps, F.lit(0), advance, get_action)


def _with_term_spans(id_spans: Column, text: Column, verdicts: Column) -> Column:
    def find_term_spans(steps: Column) -> Column:
        def classify_match(match: Column) -> Column:
            kind = let(
                F.xxhash64(_fold_case(match.value)),
                partial(_lookup_term_action, verdicts, steps),
            )
            return _as_span(kind, match)

        return F.filter(
            F.transform(find_matches(text, _TERM_PATTERN), classify_match),
            _is_term_span,
        )

    def get_uncovered_terms(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: _is_term_span(span) & (span.end > max_ends[i])
        )

    all_spans = F.concat(
        id_spans, let(powers_of_two(F.size(verdicts)), find_term_spans)
    )
    result = F.concat(
        id_spans, F.sort_array(_with_sorted_spans(all_spans, get_uncovered_terms))
    )
    return F.when(verdicts.isNotNull(), result).otherwise(id_spans)


def _is_term_span(span: Column) -> Column:
    return span.kind.isin(GENERALISED, REMOVED)


def _with_sorted_spans(
    spans: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Call ``body`` with the spans sorted by start, longest first, and the running maximum end
    offset of the spans preceding each one."""
    keyed = F.transform(
        spans, lambda s: F.struct(s.start, -s.end, _is_term_span(s), s.alias("span"))
    )

    def with_max_ends(sorted_spans: Column) -> Column:
        running_max = prefix_scan(
            F.concat(F.array(F.lit(0)), sorted_spans["end"]), F.greatest
        )
        return let(running_max, lambda max_ends: body(sorted_spans, max_ends))

    return let(F.sort_array(keyed)["span"], with_max_ends)


def _replace_spans(text: Column, spans: Column, policy: DisclosurePolicy) -> Column:
    """Redact the spans. The text is sliced as UTF-32, so locating an offset needs no scan."""

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        byte_order_mark = F.lit("\ufeff".encode("utf-32-be"))
        content = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(byte_order_mark, content), "UTF-32")

    def splice(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            stem = policy.generalisation(slice_text(utf32, span.start, span.end))
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            next_start = F.coalesce(F.get(sorted_spans, i + 1).start, span.end)
            is_disjoint = (span.start >= max_ends[i]) & (next_start >= span.end)
            replacement = F.when(
                (span.kind == GENERALISED) & is_disjoint, stem
            ).otherwise(placeholder)
            before = slice_text(utf32, max_ends[i], span.start)
            return F.when(span.end > max_ends[i], F.concat(before, replacement))

        suffix = slice_text(utf32, F.array_max(max_ends), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), suffix
        )

    redacted = let(
        F.encode(text, "UTF-32"),
        lambda utf32: _with_sorted_spans(spans, partial(splice, utf32)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
