"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a session, the previous stage's output and the source directory. All but the last
preserve the input columns, including any extra ones. See the underlying operators for how nulls,
duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, line_dedup, minhash, mixing, quality
from tillhouse.llm.corpus import (
    read_table,
    materialise,
    tokenizer_path,
    normalised_text,
)
from tillhouse.llm.queries import BYTE_TOKENIZER


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules calibrated on ``labels``."""
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicates of earlier lines, and drop documents that contain only duplicate lines."""
    deduped_df = line_dedup.drop_repeated_lines(docs)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 70% of the corpus by word count, rebalancing sources, languages and topics."""
    return mixing.sample_mixture(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` and whether they decode back to its text."""
    passthrough_cols = ["doc_id", "lang", "source"]
    hashed_df = docs.select(
        *passthrough_cols, "text", F.xxhash64(normalised_text()).alias("text_hash")
    )
    encoded_df = bpe.round_trip(
        hashed_df, tokenizer_path(BYTE_TOKENIZER), [*passthrough_cols, "text_hash"]
    )
    return encoded_df.select(
        *passthrough_cols,
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.xxhash64("decoded") == F.col("text_hash")).alias("decodes_exactly"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = materialise(apply_stage(spark, docs, sf_dir))
    return docs
