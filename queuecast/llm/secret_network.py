"""A small character-level CNN that distinguishes secrets from other long strings.

Each character is embedded together with a flag marking it as part of the candidate or of its context. The embedding
is followed by one convolution with ReLU, global max pooling and a linear output layer.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

EMBEDDING, WIDTH, FILTERS = 12, 7, 32
# ASCII codes; the last represents any other character. Context and candidate each get their own set. Zero is padding.
ALPHABET_SIZE = 128
# Snippets are split into overlapping rows of this length. Max pooling spans all of a snippet's rows, so there is no
# truncation.
ROW_LENGTH = 64
POSITIONS_PER_ROW = ROW_LENGTH - WIDTH + 1
ROWS_PER_BATCH = 64
CHARACTER_CLASSES = [
    string.digits,
    string.ascii_uppercase,
    string.ascii_lowercase,
    "aeiouAEIOU",
    string.whitespace,
]
BATCH, LEARNING_RATE = 64, 0.01


class Snippet(NamedTuple):
    """A candidate ``value`` with the text before and after it."""

    before: str
    value: str
    after: str


class Network(NamedTuple):
    """The weights of the network."""

    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the uncalibrated log odds that each snippet's value is a secret."""
        if not snippets:
            return np.zeros(0)
        rows, row_offsets = _encode_snippets(snippets)
        batches = (
            rows[start : start + ROWS_PER_BATCH]
            for start in range(0, len(rows), ROWS_PER_BATCH)
        )
        row_maxima = np.concatenate(
            [self._convolve(batch).max(axis=0) for batch in batches]
        )
        return self._read_out(np.maximum.reduceat(row_maxima, row_offsets))[1]

    def gradients(self, snippets: Sequence[Snippet], is_secret: np.ndarray) -> Network:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        rows, row_offsets = _encode_snippets(snippets)
        activations = self._convolve(rows)
        row_maxima = activations.max(axis=0)
        pooled = np.maximum.reduceat(row_maxima, row_offsets)
        features, logits = self._read_out(pooled)
        grad_logits = (sigmoid(logits) - is_secret) / len(snippets)
        grad_pooled = np.outer(grad_logits, self.output) * (features > 0)

        # Max pooling passes gradients only to the characters in each filter's highest-scoring window.
        is_max = row_maxima == np.repeat(
            pooled, np.diff(row_offsets, append=len(rows)), axis=0
        )
        argmax_row = np.maximum.reduceat(
            np.where(is_max, np.arange(len(rows))[:, None], 0), row_offsets
        )
        filters = np.arange(FILTERS)
        taps = np.arange(WIDTH)[:, None, None]
        symbols = rows[
            argmax_row, activations.argmax(axis=0)[argmax_row, filters] + taps
        ]
        indices = (taps * 2 * ALPHABET_SIZE + symbols) * FILTERS + filters
        grad_table = np.bincount(
            indices.ravel(),
            np.tile(grad_pooled.ravel(), WIDTH),
            WIDTH * 2 * ALPHABET_SIZE * FILTERS,
        )
        grad_table = grad_table.reshape(WIDTH, 2 * ALPHABET_SIZE, FILTERS)
        return Network(
            embedding=(grad_table @ self.kernel.transpose(0, 2, 1)).sum(axis=0),
            kernel=self.embedding.T @ grad_table,
            kernel_bias=grad_pooled.sum(axis=0),
            output=features.T @ grad_logits,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _convolve(self, rows: np.ndarray) -> np.ndarray:
        """Return activations by position, row and filter, fusing embedding and kernel into a lookup table per tap."""
        tables = self.embedding @ self.kernel
        symbols = np.ascontiguousarray(rows.T, np.intp)
        activations = tables[0].take(symbols[:POSITIONS_PER_ROW], axis=0)
        for tap in range(1, WIDTH):
            activations += tables[tap].take(
                symbols[tap : tap + POSITIONS_PER_ROW], axis=0
            )
        return activations

    def _read_out(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.kernel_bias, 0)
        return (
            features,
            (features * self.output).sum(axis=1, dtype=np.float64) + self.output_bias,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def init_network(rng: np.random.Generator) -> Network:
    """Initialize random weights, with similar embeddings within a character class so rare characters need less data."""
    class_flags = np.array(
        [
            [chr(code) in chars for chars in CHARACTER_CLASSES] + [True]
            for code in range(ALPHABET_SIZE)
        ]
    )
    embedding = np.concatenate(
        [
            class_flags @ rng.normal(0, std, (class_flags.shape[1], EMBEDDING))
            for std in (0.1, 0.5)
        ]
    )
    kernel = rng.normal(0, (WIDTH * EMBEDDING) ** -0.5, (WIDTH, EMBEDDING, FILTERS))
    weights = (
        embedding,
        kernel,
        np.zeros(FILTERS),
        rng.normal(0, FILTERS**-0.5, FILTERS),
        np.zeros(1),
    )
    return Network(*(weight.astype(np.float32) for weight in weights))


def train_network(
    positives: Sequence[Snippet],
    negatives: Sequence[Snippet],
    n_steps: int,
    rng: np.random.Generator,
) -> Network:
    """Train with Adam on class-balanced batches, decaying the learning rate linearly to zero."""
    network = init_network(rng)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network] for _ in range(2)
    )
    is_secret = np.repeat([1.0, 0.0], BATCH // 2)
    for step in range(1, n_steps + 1):
        batch = [
            samples[i]
            for samples in (positives, negatives)
            for i in rng.integers(len(samples), size=BATCH // 2)
        ]
        step_size = (
            LEARNING_RATE
            * (1 - step / (n_steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            network, network.gradients(batch, is_secret), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-6)
    return network


def _encode_snippets(snippets: Sequence[Snippet]) -> tuple[np.ndarray, np.ndarray]:
    """Encode snippets as fixed-length rows of symbols. Return the rows and the index of each snippet's first row."""
    part_lengths = np.array([len(part) for snippet in snippets for part in snippet])
    codes = np.frombuffer("".join(map("".join, snippets)).encode("utf-32-le"), "<u4")
    flags = np.repeat(
        np.tile(np.array([0, ALPHABET_SIZE, 0], np.uint8), len(snippets)), part_lengths
    )
    symbols = np.pad(
        np.minimum(codes, ALPHABET_SIZE - 1).astype(np.uint8) + flags, (0, ROW_LENGTH)
    )

    lengths = part_lengths.reshape(-1, 3).sum(axis=1)
    n_rows = np.maximum(lengths - WIDTH, 0) // POSITIONS_PER_ROW + 1
    row_offsets = np.cumsum(n_rows) - n_rows
    ends = np.cumsum(lengths)
    starts = (
        np.repeat(ends - lengths - row_offsets * POSITIONS_PER_ROW, n_rows)
        + np.arange(n_rows.sum()) * POSITIONS_PER_ROW
    )
    rows = np.lib.stride_tricks.sliding_window_view(symbols, ROW_LENGTH)[starts]
    return (
        rows * (np.arange(ROW_LENGTH) < (np.repeat(ends, n_rows) - starts)[:, None]),
        row_offsets,
    )
