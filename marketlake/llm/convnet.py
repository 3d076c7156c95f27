"""A small convolutional text classifier in NumPy, based on Kim (2014).

Each word vector combines the embeddings of the word's hash and its prefix hashes, so the model
generalises to unseen forms of a known stem. Convolution filters of several widths are followed by
max pooling and a logistic output layer.

The first embedding channel is a fixed, count-based prior: a lower confidence bound on the positive
rate among texts containing the feature. Max pooling propagates gradients to only one window per
filter, so without this prior a rare predictive word in a long text would almost never be learned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from marketlake.llm.arrays import (
    counts_to_offsets,
    run_ids,
    chunk_by_bytes,
    run_starts,
    mix64,
)
from marketlake.llm.words import split_on_non_letters

_PREFIX_BYTES = (4, 5, 6, 7)
_WILSON_Z_SCORE = 3.0
_CHUNK_BYTES = 2**20
_WINDOW_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class ConvNetSettings:
    """Model and training settings. Features in fewer than ``min_texts`` texts are ignored."""

    channels: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    min_texts: int = 3
    batch_size: int = 32
    steps: int = 400
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class _EncodedTexts:
    """Texts as a flat sequence of word ids, zero-padded so that no window spans two texts."""

    line: np.ndarray
    bounds: np.ndarray
    features: np.ndarray


@dataclass
class ConvNet:
    """A text CNN over 32-bit feature hashes. Out-of-vocabulary hashes map to embedding row 0."""

    hashes: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def width(self) -> int:
        return self.filters.shape[1] // self.embeddings.shape[1]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text, without truncating it."""
        scores = np.empty(len(texts))
        for chunk in chunk_by_bytes(texts, _CHUNK_BYTES):
            encoded = _encode(texts[chunk], self.width)
            rows = self.rows(encoded.features)
            vectors = self.word_vectors(rows, self.embeddings[:, 0])
            pooled = np.full(
                (chunk.stop - chunk.start, len(self.filters)), -np.inf, np.float32
            )
            for first_text, offsets, responses in self._responses(vectors, encoded):
                running_max = pooled[first_text : first_text + len(offsets)]
                np.maximum(
                    running_max,
                    np.maximum.reduceat(responses, offsets, axis=1).T,
                    out=running_max,
                )
            scores[chunk] = self.output(pooled)[1]
        return scores

    def rows(self, features: np.ndarray) -> np.ndarray:
        indices = self.hashes.get_indexer(features.ravel()) + 1
        return indices.reshape(features.shape).astype(np.int32)

    def word_vectors(self, rows: np.ndarray, priors: np.ndarray) -> np.ndarray:
        vectors = self.embeddings.take(rows, axis=0).sum(axis=0)
        vectors[:, 0] = priors[rows].max(axis=0)
        return vectors

    def windows(self, vectors: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        window_word_ids = sliding_window_view(word_ids, self.width)
        return vectors.take(window_word_ids, axis=0).reshape(len(window_word_ids), -1)

    def output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_biases, 0)
        logits = (hidden * self.weights).sum(axis=1, dtype=float) + self.bias
        return hidden, 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    def _responses(
        self, vectors: np.ndarray, encoded: _EncodedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the first text index, text offsets and filter responses for each window batch."""
        text_starts = encoded.bounds[:-1]
        for start in range(0, encoded.bounds[-1], _WINDOW_BATCH_SIZE):
            end = start + _WINDOW_BATCH_SIZE
            first_text = np.searchsorted(text_starts, start, "right") - 1
            offsets = np.maximum(
                text_starts[first_text : np.searchsorted(text_starts, end)] - start, 0
            )
            windows = self.windows(vectors, encoded.line[start : end + self.width - 1])
            yield first_text, offsets, self.filters @ windows.T


def train(
    texts: pa.Array, labels: np.ndarray, settings: ConvNetSettings = ConvNetSettings()
) -> ConvNet:
    """Fit the network with Adam. If either class is missing, it predicts a constant score."""
    rng = np.random.default_rng(settings.seed)
    batch_size = settings.batch_size
    batches = [
        (
            _encode(texts[i : i + batch_size], max(settings.widths)),
            labels[i : i + batch_size],
        )
        for i in range(0, len(texts), batch_size)
    ]
    hashes, positive, total = _count_document_frequencies(batches, settings.min_texts)
    network = _init_network(hashes, _wilson_lower_bound(positive, total), settings, rng)
    if len(set(labels.tolist())) < 2:
        network.weights[:] = 0
        network.bias[:] = np.log(
            (labels.sum() + 0.01) / (len(labels) - labels.sum() + 1)
        )
        return network
    # Use leave-one-out priors so that a text's own label does not leak into its features.
    priors_by_label = [
        _wilson_lower_bound(np.clip(positive - label, 0, total - 1), total - 1)
        for label in (0, 1)
    ]
    trainer = _Trainer(network, priors_by_label, settings)
    indexed_batches = [
        (encoded, network.rows(encoded.features), batch_labels)
        for encoded, batch_labels in batches
    ]
    for step in range(settings.steps):
        if step % len(indexed_batches) == 0:
            rng.shuffle(indexed_batches)
        trainer.step(*indexed_batches[step % len(indexed_batches)])
    return network


class _Trainer:
    """Trains the filters and output layer with Adam, and the embeddings with sparse SGD."""

    def __init__(
        self,
        network: ConvNet,
        priors_by_label: list[np.ndarray],
        settings: ConvNetSettings,
    ):
        self._network = network
        self._evidence = priors_by_label
        self._settings = settings
        self._parameters = (
            network.filters,
            network.filter_biases,
            network.weights,
            network.bias,
        )
        self._moments = [np.zeros((2, *param.shape)) for param in self._parameters]
        self._within_width = network.filters != 0
        self._steps = 0

    def step(
        self, encoded: _EncodedTexts, rows: np.ndarray, labels: np.ndarray
    ) -> None:
        network = self._network
        vectors = np.vstack(
            [network.word_vectors(rows, priors) for priors in self._evidence]
        )
        windows, word_ids = self._strongest_windows(vectors, encoded, labels)
        hidden, scores = network.output((windows * network.filters).sum(axis=2))
        logit_grads = (scores - labels) / self._settings.batch_size
        pooled_grads = np.outer(logit_grads, network.weights) * (hidden > 0)
        word_grads = (pooled_grads[:, :, None] * network.filters).reshape(
            word_ids.size, -1
        )
        filter_grads = (pooled_grads[:, :, None] * windows).sum(
            axis=0
        ) * self._within_width
        self._adam(
            [
                filter_grads,
                pooled_grads.sum(axis=0),
                logit_grads @ hidden,
                logit_grads.sum(),
            ]
        )
        updates = (-self._settings.learning_rate * word_grads[:, 1:]).astype(np.float32)
        np.add.at(network.embeddings[:, 1:], rows[:, word_ids.ravel()], updates[None])
        network.embeddings[0] = 0

    def _strongest_windows(
        self, vectors: np.ndarray, encoded: _EncodedTexts, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window selected by max pooling and its word ids, for each text and filter."""
        network = self._network
        max_windows = []
        max_window_word_ids = []
        for start, end, label in zip(encoded.bounds, encoded.bounds[1:], labels):
            word_ids = encoded.line[start : end + network.width - 1]
            windows = network.windows(vectors[label * len(vectors) // 2 :], word_ids)
            max_indices = (network.filters @ windows.T).argmax(axis=1)
            max_windows.append(windows[max_indices])
            max_window_word_ids.append(
                word_ids[max_indices[:, None] + np.arange(network.width)]
            )
        return np.array(max_windows), np.array(max_window_word_ids)

    def _adam(self, gradients: list[np.ndarray]) -> None:
        self._steps += 1
        decay = min(1, 2 * (1 - self._steps / self._settings.steps))
        bias_correction = np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        step_size = self._settings.learning_rate * decay * bias_correction
        for param, (first_moment, second_moment), gradient in zip(
            self._parameters, self._moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _encode(texts: pa.Array, width: int) -> _EncodedTexts:
    words = split_on_non_letters(texts)
    word_ids, unique_hashes = pd.factorize(words.hashes())
    occurrence_indices = np.empty(len(unique_hashes), np.int64)
    occurrence_indices[word_ids] = np.arange(len(word_ids))
    starts = words.starts[occurrence_indices]
    lengths = words.lengths[occurrence_indices]
    features = np.zeros((1 + len(_PREFIX_BYTES), 1 + len(unique_hashes)), np.uint32)
    features[0, 1:] = unique_hashes
    for row, prefix_length in enumerate(_PREFIX_BYTES, 1):
        features[row, 1:] = mix64(words.leading(starts, prefix_length)) * (
            lengths > prefix_length
        )
    bounds = counts_to_offsets(words.counts + width)
    padded_ids = np.zeros(bounds[-1] + width - 1, np.int32)
    padded_ids[np.arange(len(word_ids)) + width * (run_ids(words.counts) + 1)] = (
        word_ids + 1
    )
    return _EncodedTexts(padded_ids, bounds, features)


def _count_document_frequencies(
    batches: list[tuple[_EncodedTexts, np.ndarray]], min_texts: int
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return features in at least ``min_texts`` texts, with positive and total document counts."""
    text_features = [np.empty(0, np.uint32)]
    positive_text_features = [np.empty(0, np.uint32)]
    for encoded, labels in batches:
        for start, end, label in zip(encoded.bounds, encoded.bounds[1:], labels):
            hashes = np.sort(encoded.features[:, encoded.line[start:end]], axis=None)
            text_features.append(hashes[run_starts(hashes)][1:])
            if label:
                positive_text_features.append(text_features[-1])
    features = np.concatenate(text_features)
    positive_features = np.sort(np.concatenate(positive_text_features))
    features.sort()
    shifted = features[min_texts - 1 :]
    frequent = shifted[shifted == features[: len(shifted)]]
    vocabulary = frequent[run_starts(frequent)]
    positive, total = (
        np.searchsorted(occurrences, vocabulary, "right")
        - np.searchsorted(occurrences, vocabulary)
        for occurrences in (positive_features, features)
    )
    return pd.Index(vocabulary), positive, total


def _wilson_lower_bound(positive: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the Wilson lower bound of each positive rate, prepending 0 for unknown features."""
    z_squared = _WILSON_Z_SCORE**2
    margin = np.sqrt(
        z_squared * positive * (total - positive) / np.maximum(total, 1)
        + z_squared**2 / 4
    )
    return np.append(
        0, (positive + z_squared / 2 - margin) / (total + z_squared)
    ).astype(np.float32)


def _init_network(
    hashes: pd.Index,
    priors: np.ndarray,
    settings: ConvNetSettings,
    rng: np.random.Generator,
) -> ConvNet:
    widths = np.repeat(settings.widths, settings.filters_per_width)
    embeddings = rng.normal(0, 0.005, (len(priors), settings.channels))
    embeddings[0], embeddings[:, 0] = 0, priors
    filters = rng.normal(0, 0.3, (len(widths), widths.max(), settings.channels))
    filters[:, :, 0] = np.abs(filters[:, :, 0]) + 1 / widths[:, None]
    filters *= (np.arange(widths.max()) < widths[:, None])[:, :, None]
    return ConvNet(
        hashes,
        embeddings.astype(np.float32),
        filters.reshape(len(widths), -1).astype(np.float32),
        np.zeros(len(widths)),
        rng.uniform(0, 0.3, len(widths)),
        np.full(1, -4.0),
    )
