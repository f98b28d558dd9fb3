"""A convolutional text classifier in NumPy (based on Kim, EMNLP 2014).

A word's embedding is the sum of hashed embeddings for the word and its prefixes, so unseen words
stay close to related forms. The network applies convolution filters of several widths, followed by
k-max pooling and a logistic output layer.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from tallyspan.llm.bradley_terry import sigmoid

TABLE_BITS = 20
DIMENSIONS = 4
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
POOL_TOP_K = 3

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_STEM_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in (4, 5, 6, 7)], np.uint64)
_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 63, size=(5, 1), dtype=np.uint64) * 2 + 1
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Filters are stored at the maximum width. This masks the weights beyond each filter's own width.
_FILTER_MASK = (
    np.arange(_MAX_KERNEL_WIDTH * DIMENSIONS)
    < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None] * DIMENSIONS
)
_WORDS_PER_BATCH = 1 << 15

_BATCH_SIZE = 32
_MIN_STEPS = 300
_DENSE_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.002
# Lift: how many times as frequent a predictive feature is under label 1.
# Prior: the fraction of all features assumed to be predictive.
_PREDICTIVE_LIFT = 20
_PREDICTIVE_PRIOR = 1e-5
_PREDICTIVE_INIT_SCALE = 2.0


def hash_words(text: bytes) -> np.ndarray:
    """Hash a text to embedding indices, one column per word, ignoring case and ASCII punctuation.

    Index 0 is the zero embedding. It pads the end so that a filter can start at every word and
    just past the last one.
    """
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    stems = np.array(words, "S8").view("<u8") & _STEM_MASKS[:, None]
    indices = np.zeros((len(_MULTIPLIERS), len(words) + _MAX_KERNEL_WIDTH), np.int32)
    indices[:, : len(words)] = 1 + (
        np.vstack([word_hashes, stems]) * _MULTIPLIERS >> 64 - TABLE_BITS
    )
    return indices


@dataclass(frozen=True)
class Network:
    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probability(self, indices: np.ndarray) -> float:
        """Return the probability of label 1, given the output of ``hash_words``."""
        return self._judge(self._pool(indices)[0])

    def _judge(self, pooled: np.ndarray) -> float:
        return float(sigmoid(float((pooled * self.weights).sum() + self.bias[0])))

    def _embed(self, indices: np.ndarray) -> np.ndarray:
        return self.table.take(indices, axis=0).sum(axis=0)

    def _pool(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's ``POOL_TOP_K`` largest ReLU activations and their start positions."""
        batch_results = []
        for start in range(
            0, indices.shape[1] - _MAX_KERNEL_WIDTH + 1, _WORDS_PER_BATCH
        ):
            embeddings = self._embed(
                indices[:, start : start + _WORDS_PER_BATCH + _MAX_KERNEL_WIDTH - 1]
            )
            n_windows = len(embeddings) - _MAX_KERNEL_WIDTH + 1
            windows = np.hstack(
                [
                    embeddings[shift : shift + n_windows]
                    for shift in range(_MAX_KERNEL_WIDTH)
                ]
            )
            top_values, positions = _pop_top_k(self.filters @ windows.T)
            batch_results.append((top_values, start + positions))
        if len(batch_results) > 1:
            top_values, positions = map(np.hstack, zip(*batch_results))
            top_values, best = _pop_top_k(top_values)
            positions = np.take_along_axis(positions, best, axis=1)
        return np.maximum(top_values + self.filter_bias[:, None], 0), positions

    def gradients(
        self, indices: np.ndarray, label: int
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Backpropagate log loss; return ``dense`` gradients, embedding indices and their gradients."""
        pooled, positions = self._pool(indices)
        error = self._judge(pooled) - label
        grad_conv = (error * self.weights * (pooled > 0))[:, :, None]
        active_indices = indices[
            :, positions[:, :, None] + np.arange(_MAX_KERNEL_WIDTH)
        ]
        windows = self._embed(active_indices)
        grad_filters = (grad_conv * windows.reshape(*pooled.shape, -1)).sum(
            axis=1
        ) * _FILTER_MASK
        grad_windows = (grad_conv * self.filters[:, None]).reshape(windows.shape)
        dense_grads = [
            grad_filters,
            grad_conv.sum(axis=(1, 2)),
            error * pooled,
            np.array([error]),
        ]
        return dense_grads, active_indices, grad_windows

    @property
    def dense(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.weights, self.bias]


def _pop_top_k(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``POOL_TOP_K`` largest values and positions; set them to -inf in place."""
    rows = np.arange(len(activations))
    top_values = np.empty((len(rows), POOL_TOP_K), activations.dtype)
    positions = np.empty((len(rows), POOL_TOP_K), int)
    for rank in range(POOL_TOP_K):
        positions[:, rank] = best = activations.argmax(axis=1)
        top_values[:, rank], activations[rows, best] = activations[rows, best], -np.inf
    return top_values, positions


def train(
    texts: Sequence[np.ndarray], labels: Sequence[int], epochs: int, seed: int
) -> Network:
    """Train on hashed texts, using Adam for the dense parameters and SGD for the embeddings.

    Unless both labels are present, the network predicts the same probability for every text.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(texts, labels, rng)
    if len(set(labels)) < 2:
        network.weights[:] = 0
        return network
    n_steps = max(_MIN_STEPS, epochs * len(texts) // _BATCH_SIZE)
    permutations = [
        rng.permutation(len(texts))
        for _ in range(n_steps * _BATCH_SIZE // len(texts) + 1)
    ]
    batches = np.concatenate(permutations)[: n_steps * _BATCH_SIZE].reshape(
        n_steps, _BATCH_SIZE
    )
    moments = [np.zeros((2, *param.shape)) for param in network.dense]
    for step, batch in enumerate(batches, 1):
        dense_grads, active_indices, sparse_grads = zip(
            *(network.gradients(texts[i], labels[i]) for i in batch)
        )
        lr_decay = 1 - (step - 1) / n_steps
        for param, (mean, mean_square), example_grads in zip(
            network.dense, moments, zip(*dense_grads)
        ):
            gradient = np.mean(example_grads, axis=0)
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            direction = (
                mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_square / (1 - 0.99**step)) + 1e-8)
            )
            param -= _DENSE_LEARNING_RATE * lr_decay * direction
        embedding_update = (
            _EMBEDDING_LEARNING_RATE * lr_decay * np.array(sparse_grads)
        ).astype(np.float32)
        for indices in np.stack(active_indices, axis=1):
            np.subtract.at(network.table, indices, embedding_update)
        network.table[0] = 0
    return network


def _init_network(texts: Sequence[np.ndarray], labels: Sequence[int], rng) -> Network:
    """Initialize small random weights, offset so features predictive of label 1 activate filters.

    Max pooling propagates gradients to only a few words per text. With purely random
    initialization it would rarely find the predictive words in long texts, and would overfit to
    rare words instead. Features are spread across filters so that several predictive words add up.
    """
    indices = np.arange((1 << TABLE_BITS) + 1)
    filter_ids = np.arange(len(_FILTER_MASK))
    table = rng.standard_normal((len(indices), DIMENSIONS), np.float32) * np.float32(
        0.01
    )
    table[
        indices, indices % DIMENSIONS
    ] += _PREDICTIVE_INIT_SCALE * _predictive_posterior(texts, labels, len(indices))
    table[0] = 0
    filters = rng.normal(0, 0.1, _FILTER_MASK.shape) * _FILTER_MASK
    filters[filter_ids, filter_ids % DIMENSIONS] += 1
    prior_odds = (sum(labels) + 1) / (len(labels) - sum(labels) + 1)
    weights = np.full((len(filter_ids), POOL_TOP_K), 1 / len(filter_ids) / POOL_TOP_K)
    dense_params = filters, np.zeros(len(filter_ids)), weights, np.log([prior_odds])
    return Network(table, *(param.astype(np.float32) for param in dense_params))


def _predictive_posterior(
    texts: Sequence[np.ndarray], labels: Sequence[int], n_features: int
) -> np.ndarray:
    """Return the posterior probability that each feature is far more frequent under label 1."""
    feature_counts = np.zeros((2, n_features))
    for indices, label in zip(texts, labels):
        distinct, counts = np.unique(indices, return_counts=True)
        # Use sublinear term frequency, since words tend to repeat within a text.
        feature_counts[label, distinct] += np.log2(1 + counts)
    positive_rate = (feature_counts[1].sum() + 1) / (feature_counts.sum() + 2)
    log_likelihood_ratio = feature_counts[1] * np.log(
        _PREDICTIVE_LIFT
    ) - feature_counts.sum(0) * np.log1p(positive_rate * (_PREDICTIVE_LIFT - 1))
    return sigmoid(log_likelihood_ratio + np.log(_PREDICTIVE_PRIOR))
