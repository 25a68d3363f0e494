"""Exact tail probabilities of the binomial distribution."""

from __future__ import annotations

import numpy as np


def critical_count(trials: int, p: float, alpha: float) -> int:
    """Return the largest ``k`` with P(at most ``k`` successes) <= ``alpha``, or -1 if none exists.

    Observing at most ``k`` successes shows, at significance level ``alpha``, that the true success
    probability is below ``p``. This is the one-sided Clopper-Pearson bound, solved for the count.
    """
    if not (0 < p < 1 and 0 < alpha < 0.5):
        raise ValueError(
            "the chance must lie between 0 and 1, and the level between 0 and 0.5"
        )
    counts = np.arange(int(trials * p))
    log_ratios = np.log((trials - counts) / (counts + 1) * p / (1 - p))
    log_pmf = trials * np.log1p(-p) + np.append(0, np.cumsum(log_ratios))
    return int(np.count_nonzero(np.logaddexp.accumulate(log_pmf) <= np.log(alpha))) - 1
