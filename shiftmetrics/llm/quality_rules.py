"""Filter out low-quality text using a few fixed rules and interpretable rules learned from labelled documents."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.decision_list import Rule, learn_decision_list
from shiftmetrics.llm.frames import bottom_k_sample
from shiftmetrics.llm.text_statistics import RATIOS, ratio, with_statistics


class BaseRules(NamedTuple):
    """Fixed thresholds that every text must meet, regardless of the learned rules."""

    least_words: int = 50
    most_repeat_percent: int = 50

    def failed(self) -> Column:
        """Return whether a row's text statistics show too few words, or too many words in repeated phrases."""
        too_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > self.most_repeat_percent * F.col("n_words")
        return (F.col("n_words") < self.least_words) | too_repetitive


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    base: BaseRules = BaseRules(),
    most_examples: int = 20_000,
) -> list[Rule]:
    """Learn rules over ``RATIOS`` that predict a ``quality`` of 0 in ``labels`` (``doc_id``, ``quality``).

    Statistics are collected for at most ``most_examples`` labelled documents, sampled by a hash of their ids. Labels
    with a null id or quality, or without a matching document, are ignored; an id with several labels uses the lowest.
    Documents that fail the ``base`` rules are excluded, and no rule is learned unless both classes have examples.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("junk")
    )
    sample_df = bottom_k_sample(
        doc_labels.withColumn("draw", F.xxhash64("doc_id")), most_examples
    )
    stats_df = with_statistics(
        docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    ).filter(~base.failed())
    examples = stats_df.select(
        "draw", "junk", *(ratio(name).alias(name) for name in RATIOS)
    )
    table = examples.orderBy(*examples.columns).limit(most_examples).toArrow()
    return learn_decision_list(
        {name: table[name].to_numpy() for name in RATIOS}, table["junk"].to_numpy()
    )


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], *, base: BaseRules = BaseRules()
) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``rule`` and ``kept``, without a shuffle.

    ``rule`` describes the first of ``rules`` that rejects the text, if any. A row is ``kept`` if it passes both ``rules``
    and ``base``; null and empty texts have too few words. Each row is evaluated independently, regardless of its id.
    """
    evaluated = with_statistics(docs).withColumns(
        {"base_failed": base.failed(), "rule": first_rejecting_rule(rules)}
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def first_rejecting_rule(rules: Sequence[Rule]) -> Column:
    """Compile the decision list into one ``CASE`` expression over the text statistics."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        predicate = reduce(
            and_, (condition.holds(ratio(condition.feature)) for condition in rule)
        )
        case_expr = case_expr.when(predicate, " and ".join(map(str, rule)))
    return case_expr
