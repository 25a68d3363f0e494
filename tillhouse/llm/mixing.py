"""Sample a corpus so that its tokens meet target weights in several dimensions at once.

Iterative proportional fitting (Deming and Stephan, 1940) finds one factor per source, language and
topic. A document's probability is the product of its factors, or 1 if that is larger: nothing is
repeated, and the fitting makes up for what the cap withholds. Each document is then drawn by a
hash, so the sample is the same on any cluster and after any retry.

Without targets, every value of a dimension, null included, is a level with its own marginal and
factor. The token totals per combination of levels are raked in memory if they are few, and else by
the same steps as aggregates and joins. With targets, the levels are the values that these name and
one more for all others, so the settings bound the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.draws import DEFAULT_SEED, RandomDraws
from tillhouse.functions.literals import array_literal
from tillhouse.llm.corpus import row_key, materialise, materialise_with_metric
from tillhouse.llm.topics import TopicModel
from tillhouse.operators.joins import join_parents

DIMENSIONS = ("source", "lang", "topic")

_SWEEPS, _TOLERANCE = 500, 1e-6
# Targets count as met if no level is off by more than this share of the sample.
_ACCEPTED_ERROR = 1e-3
_SHRINKING, _SMALLEST_BUDGET = 0.9, 1e-6
# Targets that are out of reach would otherwise drive a factor to infinity.
_MAX_FACTOR = 1e30
# A combination of levels is a few numbers, so this many take some 10 MB to fetch or broadcast.
_CELLS_IN_MEMORY = 250_000


@dataclass(frozen=True)
class MixtureConfig:
    targets: Mapping[str, Mapping[str | None, float]] | None = None
    """Per dimension, the weight of each value as text; the key None stands for all other values.

    Dimensions that are left out are free. Values that the corpus lacks are ignored. If the corpus
    cannot fill the budget at these weights, the sample is smaller instead of skewed.
    """
    temperature: float = 0.5
    """Without targets, the weights are those of the corpus after each combination of levels is
    raised to this power, which takes the weight off whatever dominates."""
    budget_share: float = 0.7
    """The share of the corpus's tokens to sample."""
    seed: int = DEFAULT_SEED


def mix_documents(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig(), topics: int = 8
) -> DataFrame:
    """Per row: ``doc_id``, its three levels, ``n_tokens``, ``probability`` and ``sampled``.

    Tokens are the words of the whole text, and topics are learned from the corpus. For counts or
    topics of your own, use :func:`with_probability`.

    Null is a level of its own, or with targets one of the other values. A null or empty text weighs
    nothing and is drawn like others of its levels. Every row counts and gives a row, but rows equal
    in id and text share their draw. An empty table gives an empty one. Other columns are ignored.
    """
    learned = TopicModel(docs, *_given(), count=topics)
    return with_probability(learned.rows, "n_words", DIMENSIONS, mixture).select(
        "key.doc_id",
        *DIMENSIONS,
        F.col("n_words").alias("n_tokens"),
        "probability",
        (_sampling_draw(mixture) < F.col("probability")).alias("sampled"),
    )


def sample_mixture(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig(), topics: int = 8
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`mix_documents` samples.

    One pass over the texts fits and a second one draws. They are shuffled only if there are too
    many combinations of levels to broadcast.
    """
    learned = TopicModel(docs, *_given(), count=topics)
    rated = _fit_mixture(learned.rows, "n_words", DIMENSIONS, mixture)
    rows = docs.select(
        F.struct("*").alias("row"), *_given(), learned.of_text().alias("topic")
    )
    return (
        rated(rows)
        .filter(_sampling_draw(mixture) < F.col("probability"))
        .select("row.*")
    )


def with_probability(
    rows: DataFrame,
    tokens: str,
    dimensions: Sequence[str],
    mixture: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Fit the factors to ``rows``, and give each row its ``probability``.

    Raises a ValueError if the targets contradict each other on these rows.
    """
    return _fit_mixture(rows, tokens, dimensions, mixture)(rows)


def sampling_probability(
    rows: DataFrame, tokens: str, dimensions: Sequence[str], mixture: MixtureConfig
) -> Column:
    """Like :func:`with_probability` for a mixture with targets, but as an expression."""
    if not mixture.targets:
        raise ValueError(
            f"give targets for some of {list(dimensions)}, or use with_probability"
        )
    names = {
        name: [v for v in to if v is not None] for name, to in mixture.targets.items()
    }
    levels = [_level_index(dimension, values) for dimension, values in names.items()]
    totals = (
        rows.filter(F.col(tokens) > 0).groupBy(*levels).agg(F.sum(tokens)).toArrow()
    )
    if not len(totals):
        return F.lit(1.0)
    *cells, supply = (column.to_numpy() for column in totals.columns)
    table = TokenTable(
        cells, [len(values) + 1 for values in names.values()], supply.astype(float)
    )

    weights = [[mixture.targets[d].get(v, 0) for v in (None, *names[d])] for d in names]
    factors = table.fit_weights(weights, mixture.budget_share * table.supply.sum())

    product = F.lit(1.0)
    for level, values in zip(levels, factors):
        product *= array_literal(values.tolist(), "array<double>")[level]
    return F.least(product, F.lit(1.0))


@dataclass(frozen=True)
class TokenTable:
    """The tokens that a corpus has in each combination of levels."""

    cells: Sequence[np.ndarray]
    """Per dimension, the level of each combination."""
    sizes: Sequence[int]
    supply: np.ndarray

    def marginals(self, tokens: np.ndarray) -> list[np.ndarray]:
        return [
            np.bincount(levels, tokens, size)
            for levels, size in zip(self.cells, self.sizes)
        ]

    def rake(self, targets: Sequence[np.ndarray]) -> tuple[list[np.ndarray], float]:
        """Factors that give each level its target in tokens, and the largest share still amiss."""
        factors = [np.ones(size) for size in self.sizes]
        rates = np.ones(len(self.supply))
        for _ in range(_SWEEPS):
            error = 0.0
            for levels, factor, target in zip(self.cells, factors, targets):
                expected = np.bincount(
                    levels, self.supply * np.minimum(rates, 1), len(target)
                )
                error = max(error, np.abs(expected - target).max() / target.sum())
                change = np.divide(
                    target, expected, out=np.ones(len(target)), where=expected > 0
                )
                change = np.where(factor > _MAX_FACTOR, np.minimum(change, 1), change)
                factor *= change
                rates *= change[levels]
            if error < _TOLERANCE:
                break
        return factors, error

    def fit_weights(
        self, weights: Sequence[Sequence[float]], budget: float
    ) -> list[np.ndarray]:
        """Rake to relative weights, with as much of the budget as the corpus can supply."""
        supplies = self.marginals(self.supply)
        present = [
            np.where(supply > 0, wanted, 0) for supply, wanted in zip(supplies, weights)
        ]
        if all(wanted.sum() > 0 for wanted in present):
            shares = [wanted / wanted.sum() for wanted in present]
            for supply, share in zip(supplies, shares):
                budget = min(budget, *(supply[share > 0] / share[share > 0]))
            smallest = budget * _SMALLEST_BUDGET
            while budget > smallest:
                factors, error = self.rake([budget * share for share in shares])
                if error < _ACCEPTED_ERROR:
                    return factors
                budget *= _SHRINKING
        raise ValueError("no sample of this corpus meets all the targets")

    def flattened(self, temperature: float, budget: float) -> np.ndarray:
        """The budget, shared out by a power of the supply but never beyond the supply."""
        weights = self.supply**temperature
        scales = np.append(0, np.sort(self.supply / weights))
        order = np.argsort(self.supply / weights)
        exhausted = np.append(0, np.cumsum(self.supply[order]))
        open_weight = weights.sum() - np.append(0, np.cumsum(weights[order]))
        scale = np.interp(budget, exhausted + scales * open_weight, scales)
        return np.minimum(self.supply, scale * weights)


def _given() -> list[Column]:
    return [row_key(), F.col("source").cast("string"), F.col("lang").cast("string")]


def _fit_mixture(
    rows: DataFrame, tokens: str, dimensions: Sequence[str], mixture: MixtureConfig
) -> Callable[[DataFrame], DataFrame]:
    """A step that adds the ``probability`` to these rows, or to others of the same levels."""
    if mixture.targets:
        probability = sampling_probability(rows, tokens, dimensions, mixture)
        return lambda given: given.withColumn("probability", probability)

    levels = {
        f"level_{n}": F.xxhash64(F.col(d).cast("string"))
        for n, d in enumerate(dimensions)
    }
    supply = F.sum(F.greatest(F.col(tokens), F.lit(0))).cast("double").alias("supply")
    totals = rows.groupBy(*(level.alias(name) for name, level in levels.items())).agg(
        supply
    )
    cells, count = materialise_with_metric(totals, F.count("*"))
    are_few = count <= _CELLS_IN_MEMORY
    rates = (_rake_in_memory if are_few else _rake_by_joins)(
        cells, list(levels), mixture
    )
    rates = rates.select(
        F.xxhash64(*levels).alias("_cell"), F.col("rate").alias("_rate")
    )

    def rated(given: DataFrame) -> DataFrame:
        cell = F.xxhash64(*levels.values()).alias("_cell")
        given = given.select("*", cell)
        if are_few:
            joined = given.join(F.broadcast(rates), "_cell", "left")
        else:
            joined = join_parents(given, rates, "_cell", "left", like=rows.select(cell))
        return joined.withColumn("probability", F.least("_rate", F.lit(1.0))).drop(
            "_cell", "_rate"
        )

    return rated


def _rake_in_memory(
    cells: DataFrame, levels: Sequence[str], mixture: MixtureConfig
) -> DataFrame:
    """The ``rate`` of each combination of ``levels``: the product of its factors."""
    fetched = cells.toArrow().sort_by([(level, "ascending") for level in levels])
    supply = fetched["supply"].to_numpy()
    rates = np.ones(len(fetched))
    if (filled := supply > 0).any():
        places = [
            np.unique(fetched[level].to_numpy(), return_inverse=True)[1]
            for level in levels
        ]
        sizes = [place.max() + 1 for place in places]
        table = TokenTable([place[filled] for place in places], sizes, supply[filled])
        wanted = table.flattened(
            mixture.temperature, mixture.budget_share * supply.sum()
        )
        factors, _ = table.rake(table.marginals(wanted))
        rates = np.prod(
            [factor[place] for factor, place in zip(factors, places)], axis=0
        )
    return cells.sparkSession.createDataFrame(
        fetched.append_column("rate", pa.array(rates))
    )


def _rake_by_joins(
    cells: DataFrame, levels: Sequence[str], mixture: MixtureConfig
) -> DataFrame:
    """Like :func:`_rake_in_memory` for any number of combinations; only sums are fetched."""
    factors = {level: f"{level}_factor" for level in levels}
    rate = math.prod(map(F.col, factors.values()))
    cells = cells.withColumn("wanted", _flattened_rate(cells, mixture))
    cells = cells.withColumns({factor: F.lit(1.0) for factor in factors.values()})
    target = F.col("target")
    expected = F.col("expected")
    amiss = F.try_divide(F.max(F.abs(expected - target)), F.sum(target))
    change = F.coalesce(F.try_divide(target, expected), F.lit(1.0))
    for _ in range(_SWEEPS):
        error = 0.0
        for level, factor in factors.items():
            marginals = cells.groupBy(level).agg(
                F.sum("wanted").alias("target"),
                F.sum(F.col("supply") * F.least(rate, F.lit(1.0))).alias("expected"),
            )
            marginals, off = materialise_with_metric(marginals, amiss)
            error = max(error, off)
            step = F.least(change, F.when(F.col(factor) > _MAX_FACTOR, 1.0))
            cells = join_parents(cells, marginals, level).withColumn(
                factor, F.col(factor) * step
            )
            cells = materialise(cells.drop("target", "expected"))
        if error < _TOLERANCE:
            break
    return cells.withColumn("rate", rate)


def _flattened_rate(cells: DataFrame, mixture: MixtureConfig) -> Column:
    """:meth:`TokenTable.flattened` for a frame: the scale rises until no further cell runs out."""
    supply = F.col("supply")
    weight = F.when(supply > 0, supply**mixture.temperature).otherwise(0.0)
    budget = mixture.budget_share * cells.agg(F.sum(supply)).first()[0]
    scale, known = 0.0, -1
    while True:
        is_out = supply <= scale * weight
        count, exhausted, open_weight = cells.agg(
            F.count_if(is_out),
            F.sum(F.when(is_out, supply)),
            F.sum(F.when(~is_out, weight)),
        ).first()
        if count <= known or not open_weight:
            return F.least(supply, scale * weight)
        scale = (budget - (exhausted or 0)) / open_weight
        known = count


def _sampling_draw(mixture: MixtureConfig) -> Column:
    return RandomDraws(mixture.seed, "mixture", "key")("draw")


def _level_index(dimension: str, values: Sequence[str]) -> Column:
    """A value's place among ``values``, counted from 1, or 0 for the pooled level."""
    place = F.array_position(array_literal(values), F.col(dimension).cast("string"))
    return F.coalesce(place, F.lit(0)).cast("int").alias(dimension)
