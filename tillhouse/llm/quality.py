"""Quality rules with cutoffs calibrated to bound the false rejection rate in every stratum.

This follows "Learn then Test" (Angelopoulos et al., 2021). The labelled documents are split in two.

1. The smaller training set is used to select rules and cutoffs that separate bad documents from
   good ones.
2. The holdout set is used to test increasingly strict versions of those cutoffs in each stratum. A
   version passes if an exact binomial bound puts its false rejection rate below the limit.

The error probability is divided between the strata (Bonferroni), and each stratum uses
fixed-sequence testing, stopping at the first failure. The guarantee therefore holds for all strata
at once, for any number of rules and slack factors, if the labelled documents are a random sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.draws import DEFAULT_SEED, RandomDraws
from tillhouse.llm.binomial import critical_count
from tillhouse.llm.corpus import doc_id, materialise, materialise_with_metric
from tillhouse.llm.text_signals import SIGNALS, text_signals
from tillhouse.operators.joins import is_broadcastable, join_parents
from tillhouse.operators.workers import Batches, map_batches

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
# Multipliers for the selected cutoffs, in test order from the most lenient to the strictest.
SLACK_FACTORS = (8.0, 4.0, 3.0, 2.0, 1.5, 1.25, 1.1, 1.0)

_GRID_SIZE = 1_000
# Cost of rejecting a good document during cutoff selection; rejecting a bad one gains 1.
_FALSE_REJECTION_COST = 5


@dataclass(frozen=True)
class RiskLimit:
    """The maximum ``false_rejection`` rate in any stratum, guaranteed at the given ``confidence``.

    The rate is measured over the good documents that pass the base rules.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    strata: Sequence[str] = ("lang",)
    holdout_share: float = 0.7
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class Thresholds:
    cutoffs: Mapping[str, float]
    """Cutoff per selected rule. A document fails if its score exceeds the cutoff times the slack."""
    strata: DataFrame
    """Per ``stratum``: the number of ``good`` holdout documents, the ``allowed`` rejections among
    them, and the strictest ``slack`` factor that passed, or null if none did."""

    def judge(self, signals_df: DataFrame) -> DataFrame:
        """Add ``slack``, ``failed_rules`` and ``kept`` to the output of :func:`measure_quality`."""
        scores, slack = rule_scores(), F.col("slack")
        failures = (
            F.when(scores[rule] > cutoff * slack, rule)
            for rule, cutoff in self.cutoffs.items()
        )
        return (
            join_parents(signals_df, self.strata, "stratum", "left")
            .withColumn(
                "failed_rules",
                F.array_compact(F.array(*failures).cast("array<string>")),
            )
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        )


def rule_scores() -> dict[str, Column]:
    """Return the score expression for each candidate rule, from 0 to 1 where higher is worse."""
    words_per_char = F.try_divide("n_words", "word_chars")
    return {
        "symbols": F.try_divide("n_symbols", "word_chars"),
        "capitals": F.try_divide("n_capitals", "word_chars"),
        "punctuation": F.try_divide("n_punctuation", "word_chars"),
        "digits": F.try_divide("n_digits", "word_chars"),
        "repeated_lines": F.try_divide("n_dup_lines", "n_lines"),
        "repeated_words": F.try_divide("n_repeat_words", "n_words"),
        "short_words": words_per_char,
        "long_words": 1 - words_per_char,
    }


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Return each row's ``doc_id``, text signals, ``base_failed``, ``kept`` and failure reasons.

    A text fails the base rules if it is null, empty or under 50 words, or if over half of its words
    are in repeated windows. ``failed_rules`` lists the calibrated rules that it fails, and
    ``slack`` is the cutoff multiplier for its stratum. A score equal to its cutoff passes.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null labels are ignored,
    and a document is good if any of its labels is good. Null is treated as a separate stratum. A
    stratum with too few labels to pass the test gets a null slack, and only the base rules apply.

    Each input row produces one output row, even if its id is null or duplicated. Texts are measured
    in full, empty input produces empty output, and other columns are ignored.
    """
    signals_df = materialise(measure_quality(docs, limit.strata))
    evaluated_df = calibrate(signals_df, labels, limit).judge(signals_df)
    return evaluated_df.select(
        "doc_id", *SIGNALS, "base_failed", "kept", "failed_rules", "slack"
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, with all their columns.

    One pass calibrates and a second one filters, so the texts are never shuffled.
    """
    texts = docs.select(doc_id(), "text", *limit.strata)
    labelled_ids = labels.select(doc_id())
    if is_broadcastable(labelled_ids):
        texts = texts.join(labelled_ids, "doc_id", "left_semi")
    thresholds = calibrate(measure_quality(texts, limit.strata), labels, limit)
    signals_df = measure_quality(docs, limit.strata, F.struct("*").alias("row"))
    return thresholds.judge(signals_df).filter("kept").select("row.*")


def measure_quality(
    docs: DataFrame, strata: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Return each row's ``extra_cols``, ``doc_id``, ``stratum``, signals and ``base_failed``."""
    stratum = F.to_json(
        F.array(*(F.col(name).cast("string") for name in strata))
    ).alias("stratum")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    df = docs.select(
        *extra_cols, doc_id(), stratum, text_signals(docs.sparkSession).alias("signals")
    )
    return (
        df.select("*", "signals.*")
        .drop("signals")
        .withColumn("base_failed", base_failed)
    )


def calibrate(signals_df: DataFrame, labels: DataFrame, limit: RiskLimit) -> Thresholds:
    """Choose cutoffs from all labelled rows of :func:`measure_quality` that pass the base rules."""
    doc_labels = labels.groupBy(doc_id()).agg(
        (F.max("quality").cast("int") > 0).alias("is_good")
    )
    labelled = materialise(
        signals_df.filter(~F.col("base_failed"))
        .withColumns(rule_scores())
        .select("doc_id", "stratum", *rule_scores())
        .join(doc_labels.dropna(), "doc_id")
        .distinct()
    )
    is_held_out = (
        RandomDraws(limit.seed, "quality", "doc_id")("holdout") < limit.holdout_share
    )
    cutoffs = _select_cutoffs(labelled.filter(~is_held_out))
    good_holdout = labelled.filter(is_held_out & F.col("is_good"))
    return Thresholds(cutoffs, _calibrate_slack(good_holdout, cutoffs, limit))


def _select_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Greedily select the rule and cutoff with the highest gain on the documents still passing."""
    cutoffs, remaining_rules = {}, list(rule_scores())
    gain = F.when(F.col("is_good"), -_FALSE_REJECTION_COST).otherwise(1)
    while remaining_rules:
        scores = labelled.unpivot("is_good", remaining_rules, "rule", "score")
        histogram = scores.groupBy("rule", F.ceil(F.col("score") * _GRID_SIZE)).agg(
            F.sum(gain)
        )
        gains = np.zeros((len(remaining_rules), _GRID_SIZE + 1), np.int64)
        for rule, bucket, bucket_gain in histogram.collect():
            gains[remaining_rules.index(rule), :bucket] += bucket_gain
        if gains.max() < 2:
            break
        # Break ties with the midpoint of the widest range of cutoffs, to maximise the error margin.
        is_best = gains == gains.max()
        best_index = int(is_best.sum(axis=1).argmax())
        best_buckets = np.flatnonzero(is_best[best_index])
        rule = remaining_rules.pop(best_index)
        cutoffs[rule] = int(best_buckets[len(best_buckets) // 2]) / _GRID_SIZE
        labelled = labelled.filter(F.col(rule) <= cutoffs[rule])
    return cutoffs


def _calibrate_slack(
    good_holdout: DataFrame, cutoffs: Mapping[str, float], limit: RiskLimit
) -> DataFrame:
    def count_rejections(slack: float) -> Column:
        failures = [F.col(rule) > cutoff * slack for rule, cutoff in cutoffs.items()]
        return F.count_if(F.array_contains(F.array(F.lit(False), *failures), True))

    stats = good_holdout.groupBy("stratum").agg(
        F.count("*"), F.array(*map(count_rejections, SLACK_FACTORS))
    )
    stats, num_strata = materialise_with_metric(
        stats.toDF("stratum", "good", "rejected"), F.count("*")
    )
    max_rate = limit.false_rejection
    alpha = (1 - limit.confidence) / max(num_strata, 1)

    def run_binomial_tests(batches: Batches) -> Iterator:
        for batch in batches:
            allowed = [
                critical_count(count, max_rate, alpha)
                for count in batch["good"].to_pylist()
            ]
            # Stricter factors reject more, so all passing factors precede the first failure.
            slacks = [
                min(
                    (
                        slack
                        for slack, count in zip(SLACK_FACTORS, counts)
                        if count <= max_count
                    ),
                    default=None,
                )
                for counts, max_count in zip(batch["rejected"].to_pylist(), allowed)
            ]
            yield batch["stratum"], batch["good"], allowed, slacks

    schema = "stratum string, good long, allowed long, slack double"
    return materialise(map_batches(stats, run_binomial_tests, schema))
