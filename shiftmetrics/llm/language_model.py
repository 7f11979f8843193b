"""Score documents by masked pseudo-likelihood (Salazar et al., ACL 2020) using a model trained on the same corpus.

Each word is masked in turn and predicted from its left and right context, and the log probabilities are summed.
A word's probability is P(class | context), from a window network, times P(word | class), from exact corpus counts.
The most frequent words each get their own class; the rest are bucketed by word shape (capitalisation and suffix).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.batches import (
    with_computed_columns,
    coalesce_arrays,
    map_batches,
    share,
    iter_batch_slices,
    text_bytes,
)
from shiftmetrics.llm.frames import passthrough_struct, checkpoint_frame
from shiftmetrics.llm.window_network import WindowNetwork
from shiftmetrics.llm.words import PRESERVE_CASE, Words, mix64, run_start_mask

# The low bits of a key encode the word's shape ("look"). A rare word's input ID uses all of them; its class uses fewer.
_LOOKS, _LOOK_CLASSES = 2048, 64
_OWN_INPUTS, _OWN_CLASSES = 2048, 64
_PADDING_ID = _LOOKS + _OWN_INPUTS
_WORD_COUNT_BATCH_SIZE = 4_000_000
# Log counts are summed in fixed point at this resolution, so scores don't depend on row order.
_LOG_UNIT = 2.0**-28
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, log_likelihood double, rare_keys array<long>, rare_uses array<int>"
)
_OUTPUT_COLUMNS = ("n_tokens", "log_likelihood", "pseudo_perplexity")


class Vocabulary:
    """The most frequent words in a corpus. All other words are rare and are treated here as having a count of 1."""

    def __init__(self, frequent_words: pa.Table, shape_totals: pa.Table):
        """Build the vocabulary from corpus counts.

        ``frequent_words`` has ``key`` and ``uses``, sorted by descending frequency. ``shape_totals`` has
        ``look_class`` and ``uses``.
        """
        keys = frequent_words["key"].to_numpy()
        counts = frequent_words["uses"].to_numpy()
        shape_classes = keys % _LOOK_CLASSES
        ranks = np.arange(len(keys))
        classes = np.where(ranks < _OWN_CLASSES, _LOOK_CLASSES + ranks, shape_classes)
        shape_counts = np.bincount(
            shape_totals["look_class"].to_numpy(),
            shape_totals["uses"].to_numpy(),
            _LOOK_CLASSES,
        )
        class_counts = np.bincount(classes, counts, _LOOK_CLASSES).astype(np.float64)
        # Add-one smoothing: count one unseen word per shape class to avoid zero probabilities.
        class_counts[:_LOOK_CLASSES] += (
            shape_counts - np.bincount(shape_classes, counts, _LOOK_CLASSES) + 1.0
        )
        self.class_log_priors = np.log(class_counts / class_counts.sum())
        self._log_shares = np.log(
            np.concatenate(
                [1 / class_counts[:_LOOK_CLASSES], counts / class_counts[classes]]
            )
        )
        self._ranks = pd.Index(keys)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's key and frequency rank (-1 for rare words)."""
        keys = _compute_word_keys(words)
        return keys, self._ranks.get_indexer(keys)

    def encode(
        self, keys: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's input ID, class and log P(word | class)."""
        shapes = keys & (_LOOKS - 1)
        in_vocab = ranks >= 0
        shape_classes = shapes & (_LOOK_CLASSES - 1)
        indices = np.where(in_vocab, _LOOK_CLASSES + ranks, shape_classes)
        input_ids = np.where(in_vocab & (ranks < _OWN_INPUTS), _LOOKS + ranks, shapes)
        return (
            input_ids,
            np.where(ranks < _OWN_CLASSES, indices, shape_classes),
            self._log_shares[indices],
        )


@dataclass(frozen=True)
class Predictor:
    """Predicts a word's class from the ``reach`` words on either side. Model size is independent of corpus size."""

    vocabulary: Vocabulary
    network: WindowNetwork
    reach: int

    def examples(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's context input IDs, target class and log P(word | class)."""
        return self._examples(words, *self.vocabulary.find(words))

    def partial_scores(self, texts: list[bytes]) -> dict:
        """Score each text assuming a corpus count of 1 for rare words, and return their keys and per-text counts."""
        words = Words(texts, PRESERVE_CASE)
        keys, ranks = self.vocabulary.find(words)
        contexts, classes, in_class_log_probs = self._examples(words, keys, ranks)
        log_likelihood = words.sum_by_text(
            self.network.log_probabilities(contexts, classes) + in_class_log_probs
        )

        keys = keys[ranks < 0]
        rows = words.rows[ranks < 0]
        keys = keys[np.lexsort((keys, rows))]
        starts = np.flatnonzero(run_start_mask(keys) | run_start_mask(rows))
        offsets = np.searchsorted(rows[starts], np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return {
            "n_tokens": words.counts,
            "log_likelihood": log_likelihood,
            "rare_keys": pa.ListArray.from_arrays(offsets, keys[starts]),
            "rare_uses": pa.ListArray.from_arrays(
                offsets, np.diff(starts, append=len(keys)).astype(np.int32)
            ),
        }

    def _examples(
        self, words: Words, keys: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        input_ids, classes, in_class_log_probs = self.vocabulary.encode(keys, ranks)
        positions = np.arange(len(words)) + self.reach * (words.rows + 1)
        padded_ids = np.full(
            len(words) + self.reach * (len(words.counts) + 1), _PADDING_ID
        )
        padded_ids[positions] = input_ids
        context_columns = [
            padded_ids[positions + offset]
            for offset in range(-self.reach, self.reach + 1)
            if offset
        ]
        return np.column_stack(context_columns), classes, in_class_log_probs


@dataclass(frozen=True)
class MaskedModel(Predictor):
    """A predictor plus ``counts``, a distributed table of the ``key`` and ``uses`` of every word in the corpus."""

    counts: DataFrame

    def shared_predictor(self) -> Broadcast:
        """Broadcast the model without its word counts."""
        return share(
            self.counts.sparkSession,
            Predictor(self.vocabulary, self.network, self.reach),
        )

    def score(self, texts: list[bytes]) -> dict:
        """Return the word count and log likelihood of each text in a small batch. Every call scans ``counts``."""
        partial_scores = self.partial_scores(texts)
        keys, text_counts = (
            partial_scores[name].flatten().to_numpy()
            for name in ("rare_keys", "rare_uses")
        )
        keys_df = self.counts.sparkSession.createDataFrame(pa.table({"key": keys}))
        matched = self.counts.join(F.broadcast(keys_df), "key", "semi").toArrow()
        corpus_counts = pd.Series(
            matched["uses"].to_numpy(), matched["key"].to_numpy()
        ).reindex(keys, fill_value=1)
        rows = partial_scores["rare_keys"].value_parent_indices().to_numpy()
        gains = np.bincount(
            rows, text_counts * np.log(corpus_counts.to_numpy()), len(texts)
        )
        return {
            "n_tokens": partial_scores["n_tokens"],
            "log_likelihood": partial_scores["log_likelihood"] + gains,
        }


def train_masked_model(
    docs: DataFrame,
    *,
    vocabulary_size: int = 1 << 17,
    context_radius: int = 2,
    merges: int = 3,
) -> MaskedModel:
    """Count the words in ``docs``, then train the network on the executors for one epoch.

    Every word is a training example, predicted only from the ``context_radius`` words on either side. The epoch is
    split into ``merges`` rounds. In each round, every task trains a replica on its own partition, and Spark averages
    the replicas, weighted by example count. The model therefore depends slightly on partitioning, but a retried task
    produces the same replica.

    The ``vocabulary_size`` most frequent words are broadcast. Counts for all other words are joined at scoring time.

    Words are split on ASCII whitespace and are not normalised. Rows are not deduplicated. A corpus with no words
    produces a model that assigns every word the same probability.
    """
    counts = _count_words(docs.select(text_bytes()))
    vocabulary = _build_vocabulary(counts, vocabulary_size)
    network = WindowNetwork(
        _PADDING_ID + 1, 2 * context_radius, vocabulary.class_log_priors
    )
    model = MaskedModel(vocabulary, network, context_radius, counts)
    for round_index in range(merges):
        texts = docs.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(merges)) == round_index
        ).select(text_bytes())
        averaged = _train_and_average_replicas(texts, model, seed=round_index)
        model.network.parameters[averaged["index"].to_numpy()] = averaged[
            "value"
        ].to_numpy()
    return model


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (sum of natural logs) and ``pseudo_perplexity``.

    Null or empty text has a log likelihood of 0 and a null perplexity. Rows are scored independently. Words not seen
    in the training corpus are given a count of 1.
    """
    predictor = model.shared_predictor()
    digest = F.sha2(text_bytes(), 256).alias("digest")
    partial_scores = with_computed_columns(
        docs.select("text"),
        lambda batch: predictor.value.partial_scores(batch),
        _PARTIAL_SCORES_SCHEMA,
    )
    # Checkpoint to keep the generated row IDs stable.
    partial_scores = checkpoint_frame(
        partial_scores.select(
            "*", digest, F.monotonically_increasing_id().alias("number")
        ).drop("text")
    )
    log_likelihood = F.col("log_likelihood") + F.coalesce("gain", F.lit(0.0))
    scores = (
        partial_scores.join(
            _compute_rare_word_gains(partial_scores, model.counts), "number", "left"
        )
        .groupBy("digest")
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            F.max(log_likelihood).alias("log_likelihood"),
        )
    )
    # Checkpoint before the join so Spark can split partitions skewed by heavily duplicated texts.
    scored_docs = docs.select(passthrough_struct(docs, _OUTPUT_COLUMNS), digest).join(
        checkpoint_frame(scores), "digest", "left"
    )
    perplexity = F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    return scored_docs.withColumn("pseudo_perplexity", perplexity).select(
        "row.*", *_OUTPUT_COLUMNS
    )


def _compute_rare_word_gains(partial_scores: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the log likelihood ``gain`` per row ``number`` from rare words' corpus counts. A count of 1 adds 0."""
    rare_words = partial_scores.selectExpr(
        "number", "inline(arrays_zip(rare_keys, rare_uses)) AS (key, uses)"
    )
    log_count = F.rint(F.log("uses") / _LOG_UNIT).cast("long").alias("log_uses")
    joined = rare_words.join(counts.where("uses > 1").select("key", log_count), "key")
    return joined.groupBy("number").agg(
        (F.sum(F.col("uses") * F.col("log_uses")) * _LOG_UNIT).alias("gain")
    )


def _compute_word_keys(words: Words) -> np.ndarray:
    """Return each word's hash with its shape (initial capital flag and hash of the last two bytes) in the low bits."""
    first, last, second_last = (
        words.data[offsets]
        for offsets in (words.starts, words.ends - 1, words.ends - 2)
    )
    suffix_hashes = mix64(last.astype(np.uint64) << np.uint64(8) | second_last).view(
        np.int64
    )
    shapes = ((suffix_hashes << 1) | ((first >= ord("A")) & (first <= ord("Z")))) & (
        _LOOKS - 1
    )
    return (words.hashes.view(np.int64) & -_LOOKS) | shapes


def _iter_word_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"]):
            yield Words(batch["text"][row_slice].to_pylist(), PRESERVE_CASE)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in coalesce_arrays(
            map(_compute_word_keys, _iter_word_batches(batches)), _WORD_COUNT_BATCH_SIZE
        ):
            keys.sort()
            starts = np.flatnonzero(run_start_mask(keys))
            yield pa.record_batch(
                {"key": keys[starts], "uses": np.diff(starts, append=len(keys))}
            )

    return checkpoint_frame(
        map_batches(texts, count_partition, "key long, uses long")
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"))
    )


def _build_vocabulary(counts: DataFrame, size: int) -> Vocabulary:
    buckets = counts.groupBy(
        F.pmod("key", F.lit(_LOOK_CLASSES)).alias("look_class"),
        F.expr("int(log2(uses)) AS power"),
    )
    totals = buckets.agg(
        F.sum("uses").alias("uses"), F.count("*").alias("words")
    ).toArrow()
    # Prefilter by frequency to limit the input to the final top-k task. Words seen only once are always excluded.
    cumulative_words = np.bincount(
        totals["power"].to_numpy(), totals["words"].to_numpy()
    )[::-1].cumsum()[::-1]
    candidates = counts.where(
        F.col("uses")
        >= 2 ** int(np.flatnonzero(cumulative_words >= size).max(initial=1))
    )
    return Vocabulary(
        candidates.orderBy(F.desc("uses"), "key").limit(size).toArrow(), totals
    )


def _train_and_average_replicas(
    texts: DataFrame, model: MaskedModel, seed: int
) -> pa.Table:
    """Train one replica per task and return each parameter's ``index`` and weighted mean ``value``.

    The result is empty if no task had any examples.
    """
    predictor = model.shared_predictor()

    def iter_shuffled_examples(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rng = np.random.default_rng(seed)
        for words in _iter_word_batches(batches):
            contexts, classes, _ = predictor.value.examples(words)
            order = rng.permutation(len(words))
            yield contexts[order], classes[order]

    def train_replica(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters, num_examples = predictor.value.network.trained(
            iter_shuffled_examples(batches)
        )
        if num_examples:
            index = np.arange(len(parameters))
            yield pa.record_batch(
                {
                    "index": index,
                    "value": parameters,
                    "seen": np.full_like(index, num_examples),
                }
            )

    replicas = map_batches(texts, train_replica, "index long, value float, seen long")
    return (
        replicas.groupBy("index")
        .agg(F.expr("sum(double(value) * seen) / sum(seen) AS value"))
        .toArrow()
    )
