"""Remove exact and near-duplicate lines from a corpus, keeping the first occurrence.

Near duplicates are found as in Pass-Join (Li et al., 2011). A line is split into ``max_edits + 1``
segments, so any ``max_edits`` edits leave at least one segment intact and near its original offset.
Each line is indexed by its segments and probes with the few substrings that could match an intact
segment. The index is partitioned into length classes that share a segmentation, so a line needs one
or two sets of probes instead of one per length. Candidates are verified with a bit-parallel edit
distance. Short lines are allowed fewer edits, and so are split into fewer segments.

Exact duplicates are removed first by aggregation, and all steps before verification shuffle only
hashes. Pairs are never materialised: a semi-join stops at a line's first earlier match. For hot
segments shared by many distinct lines, lines that cannot match any other are pruned first. The rest
are partitioned into tiles of bounded size and processed in progressively larger rounds, so matched
lines skip later rounds. The implementation uses only DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    join_annotations,
    hint_shuffle_hash,
    doc_id,
    row_key,
    materialise,
    materialise_with_metric,
    normalised_text,
)
from tillhouse.llm.edit_distance import bounded_distance
from tillhouse.llm.expressions import indices, let
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import repartition_for_fan_out, join_parents

_CLASS_CHARS, _PIECE_CHARS = 16, 8
_LINE_KEY_COLUMNS = ["key", "line_no"]
_TILE_COLUMNS = ["segment", "block", "lane"]
_ROUND_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for duplicate line matching. Lengths and edits are measured in code points."""

    max_edits: int = 2
    min_chars: int = 10
    """Shorter lines, such as blank lines and closing brackets, are always retained."""
    min_near_chars: int = 32
    """Two lines may differ by ``max_edits`` if the longer has at least this length. Below it, the
    limit is scaled proportionally and rounded down."""
    tile_lines: int = 256
    """Approximate number of lines on each side (probe and index) of a shared segment's tile."""

    def __post_init__(self):
        if (
            not 1 <= self.max_edits <= _CLASS_CHARS // 2
            or self.min_near_chars < _CLASS_CHARS
        ):
            raise ValueError("allow 1 to 8 edits, in lines of at least 16 characters")

    def chars_for(self, edits: int) -> int:
        """Return the minimum line length at which ``edits`` edits are allowed."""
        return -(-edits * self.min_near_chars // self.max_edits)


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_copies`` and ``n_near`` per row.

    Texts are split on line feeds, and lines are ordered by ``doc_id`` and position. A line is
    removed if it equals an earlier line (``n_copies``), or else is within the allowed edit distance
    of one (``n_near``), whether or not that line is retained. Remaining lines keep their order.

    Null text stays null and has no lines; empty text stays empty. Null ids sort first. Rows with
    the same id and text are treated as one document and get the same result. Other rows that share
    an id are ordered by a hash of their text. Lines are compared in full, regardless of length.
    Empty input produces empty output, and other columns are ignored.
    """
    joined, annotation_col = join_annotations(
        docs, _find_first_occurrences(docs, config)
    )
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(_split_lines()))
    retained = _retained_lines(F.col(annotation_col).staying, config)
    line_stats = joined.select(
        doc_id(),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.col(annotation_col).n_near, F.lit(0)).alias("n_near"),
        retained.alias("staying"),
    )
    n_copies = (
        F.col("n_lines")
        - F.coalesce(F.array_size("staying"), F.lit(0))
        - F.col("n_near")
    )
    text = F.array_join("staying", "\n").alias("text")
    return line_stats.select(
        "doc_id", text, "n_lines", n_copies.alias("n_copies"), "n_near"
    )


def drop_repeated_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`dedup_lines`, preserving all columns of ``docs``.

    A document is dropped if it had lines of at least ``min_chars`` and all of them were removed.
    """
    joined, annotation_col = join_annotations(
        docs, _find_first_occurrences(docs, config)
    )
    retained_line_nos = F.col(annotation_col).staying
    had_long_line = F.exists(
        _split_lines(), lambda line: F.length(line) >= config.min_chars
    )
    remaining = joined.filter((F.array_size(retained_line_nos) > 0) | ~had_long_line)
    text = F.array_join(_retained_lines(retained_line_nos, config), "\n")
    return remaining.withColumn("text", text).drop(annotation_col)


def _split_lines() -> Column:
    return F.split(normalised_text(), "\n")


def _retained_lines(long_idx: Column, config: LineMatchConfig) -> Column:
    def select_lines(lines: Column) -> Column:
        short_idx = F.filter(
            indices(F.size(lines)), lambda i: F.length(lines[i]) < config.min_chars
        )
        retained_idx = F.sort_array(
            F.concat(short_idx, F.coalesce(long_idx, F.array()))
        )
        return F.transform(retained_idx, lambda i: lines[i])

    return F.when(F.col("text").isNotNull(), let(_split_lines(), select_lines))


def _find_first_occurrences(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each document's retained long-line numbers (``staying``) and ``n_near`` count."""
    lines = docs.select(row_key(), _split_lines().alias("lines"))
    lines = lines.select("key", F.posexplode_outer("lines").alias("line_no", "line"))
    lines = lines.withColumn("chars", F.length("line")).filter(
        F.col("chars") >= config.min_chars
    )
    # Identify each line by a 96-bit fingerprint.
    fingerprint = F.xxhash64("line").alias("hash"), F.crc32("line").alias("checksum")
    occurrence = F.struct(*_LINE_KEY_COLUMNS, _segment_keys(config).alias("segments"))
    distinct_lines = materialise(
        lines.select(*fingerprint, occurrence.alias("occurrence"))
        .groupBy("hash", "checksum")
        .agg(F.min("occurrence").alias("first"))
        .select("first.*")
    )

    near_dups = (
        _find_near_duplicates(docs, distinct_lines, config)
        .groupBy("key")
        .agg(F.collect_set("line_no"))
    )
    removed_line_nos = F.coalesce("near", F.array())
    return materialise(
        distinct_lines.groupBy("key")
        .agg(F.collect_list("line_no").alias("firsts"))
        .join(near_dups.toDF("key", "near"), "key", "left")
        .select(
            "key",
            F.array_except("firsts", removed_line_nos).alias("staying"),
            F.size(removed_line_nos).cast("long").alias("n_near"),
        )
    )


def _segment_keys(config: LineMatchConfig) -> Column:
    """Build a line's probe hashes, with one array per edit threshold.

    A line is included at every threshold that could apply to a pair containing it, so it is also
    compared with slightly longer lines that are allowed more edits.
    """
    chars, tiers = F.col("chars"), []
    for edits in range(1, config.max_edits + 1):
        is_eligible = chars >= config.chars_for(edits) - edits
        if edits < config.max_edits:
            is_eligible &= chars < config.chars_for(edits + 1)
        tiers.append(F.when(is_eligible, _probe_keys(edits, config.chars_for(edits))))
    return F.array(*tiers)


def _probe_keys(edits: int, tier_min_chars: int) -> Column:
    """Build a line's probe hashes. The first ``edits + 1`` are its own segments.

    If two lines match, some segment ``n`` is intact, with at most ``n`` edits before it and at most
    ``edits - n`` after it. It is therefore shifted by at most ``n`` characters, and the last
    segment is anchored to the end of the line.
    """
    chars = F.col("chars")
    own_positions = [(segment_no, 0) for segment_no in range(edits + 1)]
    shifted_positions = [
        (n, shift) for n in range(edits) for shift in range(-n, n + 1) if shift
    ]

    def class_min_length(length: Column) -> Column:
        start = length - length % _CLASS_CHARS
        return F.when(start > tier_min_chars, start).otherwise(tier_min_chars - edits)

    def build_keys(min_length: Column) -> Column:
        width = (min_length / (edits + 1)).cast("int")

        def hash_segment(segment_no: int, shift: int) -> Column:
            start = -width if segment_no == edits else width * segment_no + shift + 1
            return F.xxhash64(
                min_length, F.lit(segment_no), F.substring("line", start, width)
            )

        return F.array(
            *(hash_segment(*position) for position in own_positions + shifted_positions)
        )

    own, lower, upper = (
        class_min_length(chars + delta) for delta in (0, -edits, edits)
    )
    adjacent_keys = F.when(lower != upper, build_keys(lower + upper - own)).otherwise(
        F.array()
    )
    return F.array_union(build_keys(own), adjacent_keys)


def _find_near_duplicates(
    docs: DataFrame, distinct_lines: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the keys of distinct lines within the allowed edit distance of an earlier line."""
    keys = distinct_lines.select(
        *_LINE_KEY_COLUMNS, F.posexplode("segments").alias("tier", "segments")
    )
    keys = keys.select(
        *_LINE_KEY_COLUMNS, "tier", F.posexplode("segments").alias("slot", "segment")
    )
    keys = keys.select(
        *_LINE_KEY_COLUMNS,
        "segment",
        (F.col("slot") <= F.col("tier") + 1).alias("is_own"),
    )
    shared, max_blocks = _find_shared_segments(keys, config)
    candidates = materialise(
        _join_line_text(docs, materialise(join_parents(keys, shared, "segment")))
    )
    candidates = candidates.select(
        *_LINE_KEY_COLUMNS, "line", F.length("line").alias("chars"), F.inline("hits")
    )
    if max_blocks > _ROUND_GROWTH_FACTOR:
        is_hot_key = F.col("blocks") > _ROUND_GROWTH_FACTOR
        filtered = materialise(
            _prune_candidates(
                candidates.filter(is_hot_key).drop("blocks", "lanes"), config
            )
        )
        shared, max_blocks = _find_shared_segments(filtered, config)
        candidates = candidates.filter(~is_hot_key).unionByName(
            join_parents(filtered, shared, "segment")
        )

    probes = candidates
    matches = []
    block_range = range(_ROUND_GROWTH_FACTOR)
    while True:
        matches.append(
            materialise(
                _match_probes(probes, candidates.filter("is_own"), block_range, config)
            )
        )
        if block_range.stop >= max_blocks:
            return union_all(matches)
        probes = probes.filter(F.col("blocks") > block_range.stop).join(
            matches[-1], _LINE_KEY_COLUMNS, "left_anti"
        )
        block_range = range(block_range.stop, block_range.stop * _ROUND_GROWTH_FACTOR)


def _find_shared_segments(
    keys: DataFrame, config: LineMatchConfig
) -> tuple[DataFrame, int]:
    """Return the segments probed by another line, with their bucket counts for the index side
    (``blocks``) and probe side (``lanes``), plus the maximum block count."""
    counts = keys.groupBy("segment").agg(
        F.count_if("is_own").alias("indexed"), F.count("*").alias("probing")
    )
    shared = counts.filter((F.col("indexed") > 0) & (F.col("probing") > 1)).select(
        "segment",
        F.ceil(F.col("indexed") / config.tile_lines).cast("int").alias("blocks"),
        F.ceil(F.col("probing") / config.tile_lines).cast("int").alias("lanes"),
    )
    return materialise_with_metric(shared, F.max("blocks"))


def _prune_candidates(candidates: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Filter out lines that cannot match any other candidate.

    An edit changes at most one fixed-width chunk of a line and shifts the others by at most one
    character. A line with a match therefore has at most ``max_edits`` chunks that no other line
    contains at a nearby offset.
    """
    edits = config.max_edits
    start = F.col("start")
    shift = F.col("shift")
    is_chunk = (shift == 0) & (start + _PIECE_CHARS - 1 <= F.col("chars"))
    starts = F.sequence(F.lit(1), F.col("chars") + edits, F.lit(_PIECE_CHARS))
    is_unshared = F.bool_or(is_chunk) & (F.min("place") == F.max("place"))
    unmatchable = (
        candidates.select(F.struct(*_LINE_KEY_COLUMNS).alias("place"), "line", "chars")
        .distinct()
        .withColumn("start", F.explode(starts))
        .withColumn("shift", F.explode(F.sequence(F.lit(-edits), F.lit(edits))))
        .groupBy(F.xxhash64(start, F.substring("line", start + shift, _PIECE_CHARS)))
        .agg(is_unshared.alias("is_unshared"), F.min("place").alias("place"))
        .filter("is_unshared")
        .groupBy("place")
        .count()
        .filter(F.col("count") > edits)
    )
    return candidates.join(
        unmatchable.select("place.*"), _LINE_KEY_COLUMNS, "left_anti"
    )


def _join_line_text(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the key, ``line`` text and ``hits`` of each line that shares a segment."""
    hit = F.struct("segment", "is_own", "blocks", "lanes")
    hits_by_doc = (
        hits.repartition("key")
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(F.collect_list(hit).alias("hits"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("line_no", "hits")).alias("wanted"))
    )

    def add_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda entry: entry.withField("line", lines[entry.line_no])
        )

    joined = docs.select(row_key(), "text").join(hint_shuffle_hash(hits_by_doc), "key")
    return joined.select("key", F.inline_outer(let(_split_lines(), add_line_text)))


def _match_probes(
    probes: DataFrame, indexed: DataFrame, block_range: range, config: LineMatchConfig
) -> DataFrame:
    """Return the keys of probe lines that match an earlier line in the given index blocks."""

    def hash_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64(*_LINE_KEY_COLUMNS), F.col(count_col)).cast("int")

    def partition_by_tile(lines: DataFrame, name: str) -> DataFrame:
        entry = F.struct(F.struct(*_LINE_KEY_COLUMNS).alias("place"), "chars", "line")
        return repartition_for_fan_out(
            lines.select(*_TILE_COLUMNS, entry.alias(name)), *_TILE_COLUMNS
        )

    blocks = F.sequence(
        F.lit(block_range.start), F.least("blocks", F.lit(block_range.stop)) - 1
    )
    probes = probes.withColumn("lane", hash_bucket("lanes")).withColumn(
        "block", F.explode(blocks)
    )
    indexed = (
        indexed.withColumn("block", hash_bucket("blocks"))
        .filter(F.col("block").between(block_range.start, block_range.stop - 1))
        .withColumn("lane", F.explode(indices(F.col("lanes"))))
    )
    later, earlier = F.col("later"), F.col("earlier")
    length = F.least(
        F.greatest(earlier.chars, later.chars), F.lit(config.min_near_chars)
    )
    threshold = F.floor(length * config.max_edits / config.min_near_chars)
    is_candidate = (earlier.place < later.place) & (
        F.abs(earlier.chars - later.chars) <= threshold
    )
    distance = bounded_distance(earlier.line, later.line, config.max_edits)
    is_match = F.when(is_candidate, distance <= threshold)
    left = partition_by_tile(probes, "later").alias("l")
    right = partition_by_tile(indexed, "earlier").alias("r")
    same_tile = [F.col(f"l.{name}") == F.col(f"r.{name}") for name in _TILE_COLUMNS]
    return left.join(right, [*same_tile, is_match], "left_semi").select("later.place.*")
