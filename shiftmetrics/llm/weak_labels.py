"""Weak supervision: combine the votes of heuristic labellers, estimating their accuracies from their agreement.

The label model follows Ratner et al., "Data Programming" (NeurIPS 2016): labellers are conditionally independent
given the true class, and each has its own accuracy when it does not abstain.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftmetrics.llm.text_statistics import ratio

GOOD, JUNK = 1, -1

# The prior is equivalent to 7 correct votes out of 10 per labeller. It also breaks the symmetry between the classes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.7, 10
_MOST_STEPS, _SETTLED = 500, 1e-7


def default_labellers() -> dict[str, Column]:
    """Return overlapping heuristics based on the text statistics. Each votes ``GOOD``, ``JUNK``, or null to abstain."""
    punctuation = ratio("punctuation_share")
    capitals = ratio("capital_share")
    symbols = ratio("symbols_per_word")
    repeats = ratio("repeat_share")
    diversity = ratio("distinct_share")
    top_word = ratio("top_word_share")
    has_typical_word_length = ratio("mean_word_length").between(3, 10)
    has_min_words = F.col("n_words") >= 20
    return {
        "many_symbols": F.when(symbols > 0.1, JUNK),
        "few_letters": F.when(punctuation + ratio("digit_share") > 0.2, JUNK),
        "shouting": F.when(has_min_words & (capitals > 0.3), JUNK),
        "repeated_phrases": F.when(repeats > 0.6, JUNK),
        "repeated_lines": F.when(ratio("dup_line_share") > 0.5, JUNK),
        "small_vocabulary": F.when(diversity < 0.2, JUNK),
        "one_word_dominates": F.when(has_min_words & (top_word > 0.3), JUNK),
        "odd_word_lengths": F.when(has_min_words & ~has_typical_word_length, JUNK),
        "written_in_sentences": F.when(
            punctuation.between(0.005, 0.08) & (capitals < 0.1) & (repeats < 0.5), GOOD
        ),
        "varied_wording": F.when(
            has_min_words & (diversity > 0.4) & (top_word < 0.2) & (punctuation < 0.15),
            GOOD,
        ),
        "plain_words": F.when(
            has_typical_word_length
            & (symbols < 0.02)
            & (repeats < 0.2)
            & (capitals < 0.3),
            GOOD,
        ),
    }


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeller accuracies by expectation-maximisation from vote patterns (0 = abstain) and their counts."""
    accuracies = np.full(patterns.shape[1], _PRIOR_ACCURACY)
    n_votes = counts @ (patterns != 0)
    for _ in range(_MOST_STEPS):
        p_good = posterior(patterns, accuracies)
        expected_correct = (counts * p_good) @ (patterns == GOOD) + (
            counts * (1 - p_good)
        ) @ (patterns == JUNK)
        previous = accuracies
        accuracies = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            n_votes + _PRIOR_VOTES
        )
        if np.abs(accuracies - previous).max() < _SETTLED:
            break
    return accuracies


def posterior(patterns: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability of ``GOOD`` for each vote pattern, assuming a uniform class prior."""
    return sigmoid(patterns @ np.log(accuracies / (1 - accuracies)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
