"""Tests for exact text statistics and the held-out accuracy of the quality rules and classifier."""

import numpy as np
import pytest

from shiftmetrics.llm import queries
from shiftmetrics.llm.decision_list import Condition, covers, learn_decision_list
from shiftmetrics.llm.quality_classifier import score_quality, train_quality_model
from shiftmetrics.llm.quality_rules import (
    BaseRules,
    apply_quality_rules,
    learn_quality_rules,
)
from shiftmetrics.llm.weak_labels import estimate_accuracies
from tests.compare import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    documents,
    generate_prose,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_error_rates(
    predictions: dict[int, bool], sample_folder: str
) -> tuple[float, float]:
    """Return the false negative rate (good documents dropped) and false positive rate (bad documents kept)."""
    labels = read_column_by_id(sample_folder, "labels", "quality")
    return tuple(
        np.mean(
            [
                predictions[doc_id] != label
                for doc_id in predictions
                if labels.get(doc_id) == label
            ]
        )
        for label in (1, 0)
    )


def test_sample_corpus_stats_are_computed_once_without_shuffle(spark, sample_folder):
    result = queries.quality_verdicts(spark, sample_folder)
    plan = get_physical_plan(result.filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    texts = read_column_by_id(sample_folder, "documents")
    assert collect_by_id(result, *BASE_COLUMNS) == {
        doc_id: brute_force.compute_quality_stats(text)
        for doc_id, text in texts.items()
    }
    assert result.filter("base_failed AND kept").isEmpty()


def test_edge_case_stats_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\r\na\na\n \n \na\r",
        generate_prose(49, 1),
        generate_prose(50, 1),
        generate_prose(250_000, 2),
    ]
    result = apply_quality_rules(documents(spark, texts), [])
    assert collect_by_id(result, *BASE_COLUMNS) == {
        doc_id: brute_force.compute_quality_stats(text)
        for doc_id, text in enumerate(texts)
    }


def test_reports_first_matching_rule(spark):
    high_symbol_ratio = Condition("symbols_per_word", True, 0.5)
    short_words = Condition("mean_word_length", False, 2.0)
    docs = documents(spark, ["# #", "### ###", "clean words"])
    assert collect_by_id(
        apply_quality_rules(
            docs,
            [(high_symbol_ratio, short_words), (high_symbol_ratio,)],
            base=BaseRules(1),
        ),
        "rule",
        "kept",
    ) == {
        0: ("symbols_per_word > 0.5 and mean_word_length <= 2", False),
        1: ("symbols_per_word > 0.5", False),
        2: (None, True),
    }


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(4000) for name in "wxyz"} for _ in range(2)
    )

    def compute_true_labels(features):
        return (features["x"] > 0.7) & (features["y"] <= 0.4) | (features["z"] > 0.9)

    rules = learn_decision_list(
        train_features, compute_true_labels(train_features) ^ (rng.random(4000) < 0.03)
    )
    assert sum(map(len, rules)) <= 8
    assert (
        np.mean(
            np.any([covers(rule, test_features) for rule in rules], axis=0)
            == compute_true_labels(test_features)
        )
        > 0.99
    )


@pytest.mark.parametrize("targets", [[], [True] * 5, [False] * 5])
def test_empty_or_single_class_targets_produce_no_rules(targets):
    assert (
        learn_decision_list(
            {"x": np.arange(len(targets), dtype=float)}, np.array(targets, bool)
        )
        == []
    )


def test_handles_null_duplicate_and_unmatched_labels(spark):
    docs = documents(
        spark,
        [generate_prose(60, n) for n in range(8)]
        + [generate_prose(60, n).replace(" ", "# ") for n in range(8)],
    )
    labels = [(n, int(n < 8)) for n in range(16)] * 2 + [
        (None, 0),
        (3, None),
        (9, 1),
        (99, 0),
    ]
    rules = learn_quality_rules(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert collect_by_id(apply_quality_rules(docs, rules), "kept") == {
        n: n < 8 for n in range(16)
    }


def test_learned_rules_generalize_to_held_out_documents(spark, sample_folder):
    docs, labels = (
        queries.read_table(spark, sample_folder, name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 3 > 0"))
    result = apply_quality_rules(docs.filter("doc_id % 3 = 0"), rules).filter(
        "n_words >= 50"
    )
    false_negative_rate, false_positive_rate = compute_error_rates(
        collect_by_id(result, "kept"), sample_folder
    )
    assert false_negative_rate <= 0.03 and false_positive_rate <= 0.1


def test_estimates_labeling_function_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.6)
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_classifier_generalizes_to_held_out_documents(spark, sample_folder):
    docs, labels = (
        queries.read_table(spark, sample_folder, name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs.join(labels, "doc_id", "left_anti"), most_examples=500
    )
    false_negative_rate, false_positive_rate = compute_error_rates(
        collect_by_id(score_quality(docs, model), "kept"), sample_folder
    )
    assert false_negative_rate <= 0.03 and false_positive_rate <= 0.1


def test_texts_without_words_score_zero(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scores = collect_by_id(
        score_quality(docs, train_quality_model(docs)), "quality_score"
    )
    assert [scores[doc_id] for doc_id in range(3)] == [0, 0, 0] and all(
        0 <= score <= 1 for score in scores.values()
    )
