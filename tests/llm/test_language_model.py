"""Tests for masked language model normalization, bidirectional context and word-order sensitivity."""

import random
from collections import Counter

import numpy as np
import pytest

from shiftmetrics.llm import queries
from shiftmetrics.llm.language_model import score_pseudo_likelihood, train_masked_model
from shiftmetrics.llm.window_network import WindowNetwork
from shiftmetrics.llm.words import PRESERVE_CASE, Words
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    documents,
    generate_prose,
)


@pytest.fixture(scope="module")
def model(spark, sample_folder):
    return train_masked_model(
        queries.read_table(spark, sample_folder, "documents").filter("doc_id % 5 > 0")
    )


@pytest.fixture(scope="module")
def held_out(sample_folder) -> list[bytes]:
    return [
        text.encode()
        for doc_id, text in read_column_by_id(sample_folder, "documents").items()
        if doc_id % 5 == 0
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork(5, 2, np.log(np.full(3, 1 / 3)))
    base_params = network.parameters + rng.normal(0, 0.2, len(network.parameters))
    contexts = rng.integers(5, size=(20, 2))
    classes = rng.integers(3, size=20)
    for direction in rng.normal(0, 1e-5, (5, len(base_params))):
        losses = []
        for network.parameters in (base_params + direction, base_params - direction):
            losses.append(-network.log_probabilities(contexts, classes).mean())
        directional_derivative = (
            network.gradient(base_params, contexts, classes) @ direction
        )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            directional_derivative, rel=1e-3
        )


@pytest.mark.parametrize("side", [0, 1])
def test_network_learns_from_left_or_right_context(side):
    network = WindowNetwork(6, 2, np.zeros(6))
    contexts = np.random.default_rng(0).integers(6, size=(40_000, 2))
    network.parameters, n_examples = network.trained([(contexts, contexts[:, side])])
    assert (
        n_examples == 40_000
        and network.log_probabilities(contexts, contexts[:, side]).mean() > -0.1
    )
    assert np.exp(
        network.log_probabilities(np.tile([1, 2], (6, 1)), np.arange(6))
    ).sum() == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_documents(model, held_out):
    contexts, classes, _ = model.examples(Words(held_out, PRESERVE_CASE))
    gain = (
        model.network.log_probabilities(contexts, classes)
        - model.vocabulary.class_log_priors[classes]
    )
    assert gain.mean() > 0.1


def test_held_out_documents_score_higher_than_shuffled_text(model, held_out):
    texts = [text for text in held_out if len(text.split()) >= 100]
    shuffled = [
        b" ".join(random.Random(0).sample(text.split(), len(text.split())))
        for text in texts
    ]
    assert (
        np.mean(
            model.score(texts)["log_likelihood"]
            > model.score(shuffled)["log_likelihood"]
        )
        > 0.9
    )


def test_score_covers_all_words_and_is_independent_of_adjacent_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_prose(200_000, 1)]
    scored_df = score_pseudo_likelihood(documents(spark, texts).coalesce(1), model)
    for doc_id, (n_tokens, log_likelihood, perplexity) in collect_by_id(
        scored_df, "n_tokens", "log_likelihood", "pseudo_perplexity"
    ).items():
        assert n_tokens == len(brute_force.words(texts[doc_id]))
        assert log_likelihood == pytest.approx(
            model.score([(texts[doc_id] or "").encode()])["log_likelihood"][0], rel=1e-5
        )
        assert perplexity == (
            pytest.approx(np.exp(-log_likelihood / n_tokens)) if n_tokens else None
        )


def test_out_of_vocabulary_words_use_exact_within_class_probabilities(
    spark, as_if_large
):
    # Synthetic corpus: 250 of the 300 distinct words repeat, exceeding the vocabulary size of 80.
    corpus = [
        f"word{word_id}" for word_id in range(300) for _ in range(1 + word_id % 6)
    ]
    random.Random(0).shuffle(corpus)
    texts = [" ".join(corpus[start::5]) for start in range(5)]
    model = train_masked_model(documents(spark, texts), vocabulary_size=80)
    _, classes, _ = model.examples(Words([" ".join(corpus).encode()], PRESERVE_CASE))
    word_counts = Counter(corpus)
    class_counts = Counter(classes.tolist()) + Counter(range(64))

    texts += [texts[0], "word1 word1 unseen word1", ""]
    scored_rows = score_pseudo_likelihood(documents(spark, texts), model).collect()
    assert sorted(row.text for row in scored_rows) == sorted(texts)
    for row in scored_rows:
        contexts, classes, _ = model.examples(Words([row.text.encode()], PRESERVE_CASE))
        within_class_probs = [
            word_counts.get(word, 1) / class_counts[class_id]
            for word, class_id in zip(row.text.split(), classes)
        ]
        expected = (
            model.network.log_probabilities(contexts, classes).sum()
            + np.log(within_class_probs).sum()
        )
        assert row.log_likelihood == pytest.approx(expected, rel=1e-6)
        assert model.score([row.text.encode()])["log_likelihood"][0] == pytest.approx(
            expected, rel=1e-6
        )


def test_every_position_is_a_training_example(spark):
    # All examples fit in one training step, so their order doesn't matter.
    text = generate_prose(300, 1)
    docs = documents(spark, [text]).coalesce(1)
    untrained, trained = (train_masked_model(docs, merges=merges) for merges in (0, 1))
    contexts, classes, _ = untrained.examples(Words([text.encode()], PRESERVE_CASE))
    expected, n_examples = untrained.network.trained([(contexts, classes)])
    assert (
        n_examples == 300 and np.abs(trained.network.parameters - expected).max() < 1e-3
    )
