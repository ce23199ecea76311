"""Trial counts and match thresholds that a randomised search needs to reach a target recall."""

from __future__ import annotations

import math


def min_trials_required(success_prob: float, miss_prob: float) -> int:
    """Return the fewest independent trials for which the probability that all fail is at most ``miss_prob``."""
    return (
        1
        if success_prob >= 1
        else math.ceil(math.log(miss_prob) / math.log1p(-success_prob))
    )


def successes_lower_bound(trials: int, success_prob: float, miss_prob: float) -> int:
    """Return the largest k such that P(successes < k) <= ``miss_prob`` under the binomial distribution."""
    cdf = 0.0
    for successes in range(trials):
        cdf += (
            math.comb(trials, successes)
            * success_prob**successes
            * (1 - success_prob) ** (trials - successes)
        )
        if cdf > miss_prob:
            return successes
    return trials
