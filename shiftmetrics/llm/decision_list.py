"""Decision list learning of threshold rules by sequential covering, based on Cohen's IREP* (ICML 1995).

Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the remaining third.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold predicate: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, value):
        """Evaluate the condition on a NumPy array or a Spark column."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def learn_decision_list(
    features: Features,
    targets: np.ndarray,
    *,
    min_support: int = 2,
    min_precision: float = 0.7,
) -> list[Rule]:
    """Learn an ordered list of rules covering the positive examples in ``targets``. Examples must be shuffled.

    Learning stops at the first rule that covers fewer than ``min_support`` positives, or whose precision is below
    ``min_precision`` on either the examples it covers or their held-out subset.
    """
    rules, uncovered = [], np.ones(len(targets), bool)
    while (uncovered & targets).any():
        held_out = np.zeros(len(targets), bool)
        for class_mask in (targets, ~targets):
            held_out[np.flatnonzero(uncovered & class_mask)[2::3]] = True
        rule = _prune_rule(
            _grow_rule(features, targets, uncovered & ~held_out),
            features,
            targets,
            held_out,
        )
        covered = uncovered & covers(rule, features)
        is_precise = all(
            targets[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & held_out)
        )
        # When many positives remain, a rule that covers none of the held-out positives has overfitted.
        is_validated = (
            targets[covered & held_out].any() or targets[held_out].sum() <= min_support
        )
        if (
            not rule
            or targets[covered].sum() < min_support
            or not is_precise
            or not is_validated
        ):
            break
        # Deduplicate conditions by feature and direction, keeping the last because it is the tightest.
        rules.append(
            tuple(
                {
                    (condition.feature, condition.above): condition
                    for condition in rule
                }.values()
            )
        )
        uncovered &= ~covered
    return rules


def covers(rule: Rule, features: Features) -> np.ndarray:
    """Return a boolean mask of the examples that satisfy all conditions of the rule."""
    return np.all(
        [condition.holds(features[condition.feature]) for condition in rule], axis=0
    )


def _grow_rule(features: Features, targets: np.ndarray, covered: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until the rule covers only positives or no split has positive gain."""
    rule = []
    while (covered & ~targets).any():
        candidates = (
            _find_best_split(name, values[covered], targets[covered])
            for name, values in features.items()
        )
        (gain, _), condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule.append(condition)
        covered = covered & condition.holds(features[condition.feature])
    return tuple(rule)


def _find_best_split(
    name: str, values: np.ndarray, targets: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Find the midpoint threshold with the highest FOIL gain. Its margin breaks ties between features."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(targets[order])
    splits = np.flatnonzero(np.diff(values))
    if not len(splits):
        return (0.0, 0.0), None
    true_positives = np.stack(
        [cum_positives[splits], cum_positives[-1] - cum_positives[splits]]
    )
    num_covered = np.stack([splits + 1, len(values) - splits - 1])
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) * len(values) / (num_covered * cum_positives[-1])
    )
    side, best = np.unravel_index(gains.argmax(), gains.shape)
    low = values[splits[best]]
    high = values[splits[best] + 1]
    return (gains[side, best], (high - low) / values.std()), Condition(
        name, bool(side), float(low + high) / 2
    )


def _prune_rule(
    rule: Rule, features: Features, targets: np.ndarray, held_out: np.ndarray
) -> Rule:
    """Return the shortest prefix with the best held-out score, or the full rule if no prefix scores above zero."""

    def score_prefix(length: int) -> float:
        covered_targets = targets[held_out & covers(rule[:length], features)]
        return (2 * covered_targets.sum() - len(covered_targets)) / (
            len(covered_targets) + 2
        )

    best_length = max(range(1, len(rule) + 1), key=score_prefix, default=0)
    return rule[:best_length] if best_length and score_prefix(best_length) > 0 else rule
