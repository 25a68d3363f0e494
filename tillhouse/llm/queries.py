"""Jobs that run the corpus operators on the tables in a source folder.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding), each as
``<name>.parquet``. ``tokenizers`` is the folder containing the tokenizer files and defaults to
``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    bpe,
    chat,
    line_dedup,
    minhash,
    mixing,
    pii,
    quality,
    token_files,
)
from tillhouse.llm.corpus import read_table, tokenizer_path
from tillhouse.llm.neighbours import VectorIndex
from tillhouse.llm.token_counts import count_tokens
from tillhouse.sources.workspace import new_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def nearest_neighbours(
    spark: SparkSession, source: str, count: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, source, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return (
        VectorIndex(embeddings)
        .search(queries, count)
        .sortWithinPartitions("query_id", "rank")
    )


def chat_windows(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Format all conversations as training windows with token ids and loss masks."""
    conversations = read_table(spark, source, "conversations")
    return chat.format_conversations(
        conversations, tokenizer_path(BYTE_TOKENIZER, tokenizers)
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return every document, removing lines within edit distance two of an earlier line."""
    return line_dedup.dedup_lines(read_table(spark, source, "documents"))


def token_counts(
    spark: SparkSession, source: str, limit: int = 4_096, tokenizers: str | None = None
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    docs = read_table(spark, source, "documents")
    counts = count_tokens(docs, tokenizer_path(PIECE_TOKENIZER, tokenizers))
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability in a more uniform mixture and whether it was sampled."""
    return mixing.mix_documents(read_table(spark, source, "documents"))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each document's quality signals against cutoffs calibrated on the labels."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    evaluated_df = quality.evaluate_quality(docs, labels)
    return evaluated_df.select(
        "doc_id", *signals, "base_failed", "kept", failed_rules, "slack"
    )


def token_shards(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    end_id: int = 2,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write binary token shards and return each document's offset, token count and checksum."""
    folder = target or new_output_folder(spark, "tokens")
    docs = read_table(spark, source, "documents")
    token_files.write_tokens(
        docs, tokenizer_path(WORD_TOKENIZER, tokenizers), folder, end_id
    )
    return token_files.read_tokens(spark, folder, raw=True).select(
        "doc_id",
        "start",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its ids and of the decoded text."""
    docs = read_table(spark, source, "documents")
    decimal_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(docs, tokenizer_path(BYTE_TOKENIZER, tokenizers)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(
    spark: SparkSession,
    source: str,
    shingle_words: int = 3,
    similarity_percent: int = 85,
) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate group, the one to keep."""
    hasher = minhash.MinHash(shingle_words, similarity_percent)
    return minhash.near_duplicates(read_table(spark, source, "documents"), hasher)


def sanitised_texts(
    spark: SparkSession, source: str, names: Sequence[str] = ()
) -> DataFrame:
    """Redact identifiers, the given ``names`` and terms that reveal them from every document."""
    return pii.sanitise(
        read_table(spark, source, "documents"), pii.DisclosurePolicy(names=names)
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Count and locate every document's identifiers, and the terms that would reveal them."""
    sanitised_df = pii.sanitise(read_table(spark, source, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return sanitised_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
