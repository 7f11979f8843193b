"""Weakly supervised quality scoring: weak labellers vote, and their consensus trains a linear model on hashed features.

The model uses word-level features and none of the labellers' statistics, so it can also score the documents on which
they abstain or disagree.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.batches import with_computed_columns
from shiftmetrics.llm.frames import bottom_k_sample, checkpoint_frame
from shiftmetrics.llm.text_statistics import with_statistics
from shiftmetrics.llm.weak_labels import (
    default_labellers,
    estimate_accuracies,
    posterior,
    sigmoid,
)
from shiftmetrics.llm.words import PRESERVE_CASE, Words, mix64

# Up to 3 ** len(labellers) vote patterns are collected to the driver.
_MAX_LABELLERS = 12
_STEPS = 600
_BATCH = 128
_LEARNING_RATE = 1.0
_WEIGHT_DECAY = 1e-6

# Word-shape classes: uppercase, lowercase or non-ASCII, and digit. Any other byte maps to itself.
_CHARACTER_CLASSES = {
    "A": string.ascii_uppercase.encode(),
    "a": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "0": string.digits.encode(),
}
_BYTE_TO_SHAPE = np.array(
    [
        next(
            (ord(k) for k in _CHARACTER_CLASSES if code in _CHARACTER_CLASSES[k]), code
        )
        for code in range(256)
    ],
    np.uint64,
)


@dataclass(frozen=True)
class QualityModel:
    """The labellers' estimated ``accuracies``, and the linear scorer trained on their consensus."""

    accuracies: dict[str, float]
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 for a text without words."""
        words = Words(texts, PRESERVE_CASE)
        weight_sums = words.sum_by_text(
            self.weights[_extract_features(words, len(self.weights))].sum(axis=0)
        )
        return np.where(
            words.counts > 0,
            sigmoid(self.bias + weight_sums / np.maximum(words.counts, 1)),
            0.0,
        )


def train_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Column] | None = None,
    *,
    most_examples: int = 10_000,
    dimensions: int = 1 << 13,
) -> QualityModel:
    """Estimate the labellers' accuracies from their votes on all of ``docs``, and fit the scorer to the posteriors.

    The scorer is fitted on at most ``most_examples`` documents with a vote, sampled by a hash of id and text; each is
    collected as at most ``dimensions`` frequencies. Duplicate rows all count as votes but are deduplicated for training.
    If no document gets a vote, every text with words scores 0.5.
    """
    labellers = labellers or default_labellers()
    if len(labellers) > _MAX_LABELLERS:
        raise ValueError(f"at most {_MAX_LABELLERS} labellers are supported")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("draw"), "text")
    votes_col = F.array(
        *(F.coalesce(vote, F.lit(0)) for vote in labellers.values())
    ).alias("votes")
    votes_df = with_statistics(texts).filter("n_words > 0").select("draw", votes_col)
    votes_df = checkpoint_frame(
        votes_df.filter(F.exists("votes", lambda vote: vote != 0))
    )

    vote_patterns = votes_df.groupBy("votes").count().toArrow()
    accuracies = estimate_accuracies(
        _to_vote_matrix(vote_patterns, len(labellers)),
        vote_patterns["count"].to_numpy(),
    )
    sample_df = bottom_k_sample(votes_df.distinct(), most_examples)
    examples = (
        _compute_feature_frequencies(
            texts.join(F.broadcast(sample_df), "draw"), dimensions
        )
        .dropDuplicates(["draw"])
        .toArrow()
    )
    examples = examples.sort_by("draw")
    weights, bias = _fit_logistic_regression(
        examples,
        posterior(_to_vote_matrix(examples, len(labellers)), accuracies),
        dimensions,
    )
    return QualityModel(dict(zip(labellers, accuracies.tolist())), weights, bias)


def score_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` and ``kept`` (true if the score is at least ``threshold``), without a shuffle.

    A null or empty text scores 0. Each row is scored independently, regardless of its id.
    """
    scored = with_computed_columns(
        docs,
        lambda batch: {"quality_score": model.scores(batch)},
        "quality_score double",
    )
    return scored.withColumn("kept", F.col("quality_score") >= threshold)


def _extract_features(words: Words, dimensions: int) -> np.ndarray:
    """Return three hashed features per word: the word, its shape, and whether it is in a phrase the text repeats."""
    shape = np.minimum((words.ends - words.starts + 1) // 3, 6).astype(np.uint64)
    for positions in (
        words.starts,
        (words.starts + words.ends - 1) // 2,
        words.ends - 1,
    ):
        shape = (shape << np.uint64(8)) | _BYTE_TO_SHAPE[words.data[positions]]
    hashes = np.stack(
        [words.hashes, mix64(shape), words.in_repeats(4).astype(np.uint64)]
    )
    return (hashes.astype(np.uint32) % np.uint32(dimensions)).astype(np.int32)


def _compute_feature_frequencies(texts: DataFrame, dimensions: int) -> DataFrame:
    def featurize_batch(batch: list[bytes]) -> dict:
        words = Words(batch, PRESERVE_CASE)
        features_by_text = np.split(
            _extract_features(words, dimensions), words.bounds[1:-1], axis=1
        )
        feature_counts = [
            np.unique(features, return_counts=True) for features in features_by_text
        ]
        return {
            "features": [features for features, _ in feature_counts],
            "frequencies": [
                (counts / num_words).astype(np.float32)
                for (_, counts), num_words in zip(feature_counts, words.counts)
            ],
        }

    return with_computed_columns(
        texts, featurize_batch, "features array<int>, frequencies array<float>"
    ).drop("text")


def _to_vote_matrix(table: pa.Table, num_labellers: int) -> np.ndarray:
    return (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, num_labellers)
    )


def _fit_logistic_regression(
    examples: pa.Table, targets: np.ndarray, dimensions: int
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to soft targets with mini-batch AdaGrad. The last parameter is the bias."""
    parameters = np.zeros(dimensions + 1)
    squared_grad_sum = np.full(dimensions + 1, 1e-6)
    features, frequencies = (
        examples[name].combine_chunks() for name in ("features", "frequencies")
    )
    rng = np.random.default_rng(0)
    for _ in range(_STEPS if len(targets) else 0):
        batch_indices = rng.integers(len(targets), size=_BATCH)
        batch_features = features.take(batch_indices)
        rows = batch_features.value_parent_indices().to_numpy()
        columns = batch_features.flatten().to_numpy()
        values = frequencies.take(batch_indices).flatten().to_numpy()
        errors = (
            sigmoid(
                parameters[-1] + np.bincount(rows, parameters[columns] * values, _BATCH)
            )
            - targets[batch_indices]
        )
        gradient = (
            np.append(
                np.bincount(columns, errors[rows] * values, dimensions), errors.sum()
            )
            / _BATCH
        )
        gradient += _WEIGHT_DECAY * parameters
        squared_grad_sum += gradient**2
        parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return parameters[:-1], float(parameters[-1])
