"""A small neural network that predicts a masked word's class from its left and right context."""

from collections.abc import Iterable
from math import prod

import numpy as np

_EMBEDDING, _HIDDEN = 16, 32
_BATCH, _LEARNING_RATE = 512, 0.01
_BATCH_SIZE = 1024
# Clip logits to this magnitude so that the sum of their exponentials does not overflow float32.
_MAX_LOGIT = 60


class WindowNetwork:
    """Feed-forward network: concatenated embeddings of the context words, one tanh layer and a softmax output.

    All weights are stored in one flat vector, ``parameters``, so independently trained replicas are easy to average.
    """

    def __init__(
        self,
        vocab_size: int,
        context_size: int,
        class_log_priors: np.ndarray,
        seed: int = 0,
    ):
        """Initialise an untrained network that predicts the class priors."""
        n_classes = len(class_log_priors)
        input_dim = context_size * _EMBEDDING
        self._shapes = [
            (vocab_size, _EMBEDDING),
            (input_dim, _HIDDEN),
            (_HIDDEN,),
            (_HIDDEN, n_classes),
            (n_classes,),
        ]
        self.parameters = np.zeros(sum(map(prod, self._shapes)), np.float32)
        embeddings, hidden_weights, _, _, output_bias = self._layers(self.parameters)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(0, input_dim**-0.5, hidden_weights.shape)
        output_bias[:] = class_log_priors

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each target class given its row of context word ids."""
        layers = self._layers(self.parameters)
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), _BATCH_SIZE):
            rows = slice(start, start + _BATCH_SIZE)
            _, _, scores, totals = _forward(layers, contexts[rows])
            log_probs[rows] = np.log(
                scores[np.arange(len(scores)), targets[rows]]
            ) - np.log(totals)
        return log_probs

    def trained(
        self, examples: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, int]:
        """Run one epoch of Adam over (contexts, targets) and return the new parameters and the example count."""
        parameters = self.parameters.copy()
        step = 0
        n_examples = 0
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for contexts, targets in examples:
            n_examples += len(targets)
            for start in range(0, len(targets), _BATCH):
                gradient = self.gradient(
                    parameters,
                    contexts[start : start + _BATCH],
                    targets[start : start + _BATCH],
                )
                # Prevent the moments of unused embeddings from decaying to subnormal floats, which are very slow.
                gradient += np.float32(1e-15)
                step += 1
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                step_size = _LEARNING_RATE * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
        return parameters, n_examples

    def gradient(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood of ``targets``."""
        layers = embeddings, hidden_weights, _, output_weights, _ = self._layers(
            parameters
        )
        inputs, hidden, scores, totals = _forward(layers, contexts)
        d_logits = scores / (totals[:, None] * len(targets))
        d_logits[np.arange(len(targets)), targets] -= 1 / len(targets)
        d_hidden = (d_logits @ output_weights.T) * (1 - hidden * hidden)
        flat_indices = contexts.reshape(-1, 1) * _EMBEDDING + np.arange(_EMBEDDING)
        d_embeddings = np.bincount(
            flat_indices.ravel(), (d_hidden @ hidden_weights.T).ravel(), embeddings.size
        )
        grads = (
            d_embeddings,
            inputs.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        )
        return np.concatenate([grad.ravel() for grad in grads], dtype=np.float32)

    def _layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([prod(shape) for shape in self._shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(parameters, ends[:-1]), self._shapes)
        ]


def _forward(layers: list[np.ndarray], contexts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the concatenated embeddings, hidden activations, unnormalised softmax scores and their row sums."""
    embeddings, hidden_weights, hidden_bias, output_weights, output_bias = layers
    inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
    hidden = np.tanh(inputs @ hidden_weights + hidden_bias)
    scores = hidden @ output_weights
    scores += output_bias
    np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
    return inputs, hidden, scores, scores @ np.ones_like(output_bias)
