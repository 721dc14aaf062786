"""A small causal self-attention language model (Vaswani et al., 2017) in NumPy, with manual backpropagation.

It has one attention head with a learned relative position bias, one hidden layer, and a class-based softmax
(Goodman, 2001): the network predicts the class of the next subword, and subwords share their class's probability in
proportion to their counts. The cost per token is therefore independent of vocabulary size, making it feasible to train
on and score an entire corpus. Each subword has its own embedding, and a step updates only those used in its batch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trialframe.llm.tasks import sizes_to_bounds, concat_ranges, row_sums

# The softmaxes use base 2 because exp2 is faster than exp. Clipping exponents to this magnitude keeps
# float32 sums finite and avoids slow subnormal arithmetic.
_MAX_EXPONENT = 40
_WINDOWS_PER_BATCH = 192


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Each window predicts ``stride`` tokens, preceded by ``overlap`` context-only tokens.

    Leave ``n_symbols`` unset for one embedding per subword. With fewer, the rarest subwords share the last embedding.
    """

    width: int = 16
    hidden: int = 32
    n_symbols: int | None = None
    n_classes: int = 64
    stride: int = 16
    overlap: int = 8

    def __post_init__(self) -> None:
        if self.width % 2:
            raise ValueError("The width must be even.")

    def for_ids(self, vocab_size: int) -> Architecture:
        """Return a copy with ``n_symbols`` resolved for ``vocab_size``, as required by ``shapes`` and the weights."""
        return replace(self, n_symbols=self.n_symbols or vocab_size + 1)

    @property
    def shapes(self) -> dict[str, tuple[int, int]]:
        return {
            "embedding": (self.n_symbols, self.width),
            "query": (self.width, self.width),
            "distance": (1, self.stride + self.overlap),
            "hidden": (2 * self.width, self.hidden),
            "output": (self.hidden, self.n_classes),
        }

    def initial_weights(self) -> np.ndarray:
        """Return random weights as a flat array. The output layer is zero, so the model starts as a unigram model."""
        weights = np.random.default_rng(0).normal(
            0, self.width**-0.5, sum(map(np.prod, self.shapes.values()))
        )
        params = self.parts(weights)
        params["distance"][:] = -np.log2(1 + np.arange(self.stride + self.overlap))
        params["output"][:] = 0
        return weights.astype(np.float32)

    def parts(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat array of weights or gradients into matrix views, keyed by parameter name."""
        ends = np.cumsum([np.prod(shape) for shape in self.shapes.values()])
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self.shapes.items(), np.split(flat, ends))
        }


class _Activations(NamedTuple):
    """Intermediate results of a forward pass, with one row per window or per predicted token."""

    symbols: np.ndarray
    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    features: (
        np.ndarray
    )  # token embedding concatenated with its attention context vector
    hidden: np.ndarray
    odds: np.ndarray  # odds of each class, relative to its prior
    totals: np.ndarray  # softmax denominator: the prior-weighted sum of the odds
    targets: np.ndarray  # class of each next token, or -1 for padding
    chosen: np.ndarray  # index of each target in the flattened odds


class AttentionModel:
    """Language model over the subword vocabulary in ``counts``. The last id is both the BOS and the EOS token."""

    def __init__(
        self, architecture: Architecture, counts: np.ndarray, weights: np.ndarray
    ):
        architecture = architecture.for_ids(len(counts))
        self._sizes = architecture
        self.weights = weights.copy()
        self._gradient = np.zeros_like(weights)
        self._parts, self._gradient_parts = architecture.parts(
            self.weights
        ), architecture.parts(self._gradient)
        unigram = (counts + 0.5) / (counts + 0.5).sum()
        by_frequency = np.argsort(-unigram, kind="stable")
        self._log_unigram = np.log(unigram)
        self._boundary = len(counts) - 1

        # An extra id pads the last window of a text. Its class is -1, which masks it out of the loss.
        self._class_of = np.full(len(counts) + 1, -1)
        self._symbol_of = np.zeros(len(counts) + 1, np.int64)
        self._class_of[by_frequency] = _assign_frequency_classes(
            unigram[by_frequency], architecture.n_classes
        )
        self._prior = np.bincount(
            self._class_of[:-1], unigram, architecture.n_classes
        ).astype(weights.dtype)
        # Order embeddings by frequency to improve cache locality.
        self._symbol_of[by_frequency] = np.minimum(
            np.arange(1, len(counts) + 1), architecture.n_symbols - 1
        )
        self._symbol_of[self._boundary] = 0

        positions = np.arange(architecture.stride + architecture.overlap)
        distances = positions[architecture.overlap :, None] - positions
        self._distances = distances.clip(0)
        self._is_past = (distances >= 0).astype(weights.dtype)
        self._cells = np.arange(
            architecture.n_symbols * architecture.width // 2
        ).reshape(architecture.n_symbols, -1)

    def windows(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split ragged texts into overlapping windows in which each token, including EOS, is a target exactly once.

        Return the windows and each text's row offsets. A row holds the window's inputs plus one extra id, since
        every position predicts the next token. No window spans two texts.
        """
        stride = self._sizes.stride
        overlap = self._sizes.overlap
        lengths = np.diff(offsets)
        n_windows = lengths // stride + 1
        starts = sizes_to_bounds(n_windows * stride + overlap + 1)
        padded_ids = np.full(starts[-1], self._boundary + 1, np.int32)
        padded_ids[starts[:-1, None] + np.arange(overlap + 1)] = self._boundary
        padded_ids[concat_ranges(starts[:-1] + overlap + 1, lengths)] = token_ids
        padded_ids[starts[:-1] + overlap + 1 + lengths] = self._boundary
        window_starts = np.repeat(starts[:-1], n_windows) + stride * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        return sliding_window_view(padded_ids, stride + overlap + 1)[
            window_starts
        ], sizes_to_bounds(n_windows)

    def log_probabilities(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each text in a ragged array, including its EOS token."""
        windows, window_offsets = self.windows(token_ids, offsets)
        log_ratios = np.concatenate(
            [self.gains(batch) for batch in _split_batches(windows)]
        )
        unigram_log_probs = (
            row_sums(self._log_unigram[token_ids], offsets)
            + self._log_unigram[self._boundary]
        )
        return unigram_log_probs + row_sums(log_ratios, window_offsets)

    def gains(self, windows: np.ndarray) -> np.ndarray:
        """Return each window's log-likelihood ratio against the unigram model."""
        activations = self._forward(windows)
        log_ratios = np.log(
            activations.odds.take(activations.chosen) / activations.totals
        ) * (activations.targets >= 0)
        return _sum_last_axis(
            log_ratios.reshape(len(windows), -1).astype(np.float64)
        ).ravel()

    def split(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a flat array of weights or gradients into views of the embedding matrix and the dense parameters."""
        embedding = self._parts["embedding"]
        return flat[: embedding.size].reshape(embedding.shape), flat[embedding.size :]

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the windows' negative log-likelihood in bits."""
        symbols, d_embeddings, d_dense = self.sparse_gradient(windows)
        d_embedding_table = np.zeros_like(self._parts["embedding"])
        d_embedding_table[symbols] = d_embeddings
        return np.append(d_embedding_table, d_dense)

    def sparse_gradient(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the symbols used in the batch, their embedding gradients and the dense parameter gradients.

        The gradients are views of a shared buffer that the next call overwrites.
        """
        activations = self._forward(windows)
        params = self._parts
        width = self._sizes.width
        grads = self._gradient_parts
        tokens = activations.features[:, :width]

        # The gradient of the logits is these errors scaled by a per-row factor and the per-column prior. Both
        # scalings are applied to the narrower matrices on either side.
        errors = activations.odds
        loss_mask = activations.targets >= 0
        errors.ravel()[activations.chosen] -= activations.totals / self._prior.take(
            activations.targets * loss_mask
        )
        factors = np.repeat(loss_mask / activations.totals, self._sizes.hidden).reshape(
            activations.hidden.shape
        )
        factors *= activations.hidden > 0
        d_hidden = _block_matmul(errors, (params["output"] * self._prior).T)
        d_hidden *= factors
        factors *= activations.hidden
        grads["output"][:] = _transpose_matmul(factors, errors) * self._prior
        grads["hidden"][:] = _transpose_matmul(activations.features, d_hidden)

        d_context = _block_matmul(d_hidden, params["hidden"][width:].T).reshape(
            activations.queries.shape
        )
        d_scores = d_context @ activations.keys
        d_scores -= _sum_last_axis(d_scores * activations.attention)
        d_scores *= activations.attention
        d_scores *= math.log(2)
        d_queries = (d_scores @ activations.embedded).reshape(-1, width)
        grads["query"][:] = _transpose_matmul(tokens, d_queries)
        grads["distance"][:] = np.bincount(
            self._distances.ravel(), d_scores.sum(axis=0).ravel()
        )

        d_embedded = activations.attention.swapaxes(1, 2) @ d_context
        d_embedded += d_scores.swapaxes(1, 2) @ activations.queries
        d_tokens = _block_matmul(d_hidden, params["hidden"][:width].T)
        d_tokens += _block_matmul(d_queries, params["query"].T)
        d_embedded[:, self._sizes.overlap :] += d_tokens.reshape(d_context.shape)
        is_used = np.zeros(self._sizes.n_symbols, bool)
        symbol_to_row = np.empty(self._sizes.n_symbols, np.int32)
        is_used[activations.symbols] = True
        symbols = np.flatnonzero(is_used)
        symbol_to_row[symbols] = np.arange(len(symbols))
        # View pairs of floats as complex numbers so that each scatter-add step accumulates two values.
        complex_dtype = np.result_type(self.weights, np.complex64)
        indices = self._cells.take(
            symbol_to_row.take(activations.symbols), axis=0
        ).ravel()
        d_embeddings = grads["embedding"][: len(symbols)]
        d_embeddings[:] = 0
        np.add.at(
            d_embeddings.ravel().view(complex_dtype),
            indices,
            d_embedded.ravel().view(complex_dtype),
        )
        return symbols, d_embeddings, self.split(self._gradient)[1]

    def _forward(self, windows: np.ndarray) -> _Activations:
        params = self._parts
        overlap = self._sizes.overlap
        width = self._sizes.width
        symbols = self._symbol_of.take(windows[:, :-1])
        targets = self._class_of.take(windows[:, overlap + 1 :]).ravel()
        embedded = params["embedding"].take(symbols, axis=0)
        keys = np.ascontiguousarray(embedded.swapaxes(1, 2))
        features = np.empty((len(targets), 2 * width), embedded.dtype)
        window_features = features.reshape(len(windows), -1, 2 * width)
        window_features[:, :, :width] = embedded[:, overlap:]
        queries = _block_matmul(features[:, :width], params["query"]).reshape(
            len(windows), -1, width
        )

        attention = _exp2_in_place(queries @ keys)
        attention *= self._is_past * np.exp2(params["distance"].take(self._distances))
        attention /= _sum_last_axis(attention)
        np.matmul(attention, embedded, out=window_features[:, :, width:])

        hidden = _block_matmul(features, params["hidden"])
        np.maximum(hidden, 0, out=hidden)
        odds = _exp2_in_place(_block_matmul(hidden, params["output"]))
        totals = odds @ self._prior
        target_indices = np.arange(0, odds.size, odds.shape[1]) + np.maximum(targets, 0)
        return _Activations(
            symbols,
            embedded,
            keys,
            queries,
            attention,
            features,
            hidden,
            odds,
            totals,
            targets,
            target_indices,
        )


class Trainer:
    """Updates model weights in place using Adam (Kingma and Ba, 2015) with learning rate decay.

    Embedding updates are sparse: an embedding and its moment estimates change only when the batch uses it.
    """

    def __init__(
        self, model: AttentionModel, steps_before: int = 0, learning_rate: float = 0.02
    ):
        self._model = model
        self._steps_before = steps_before
        self._rate = learning_rate
        self._mean = np.zeros_like(model.weights)
        self._square = np.zeros_like(model.weights)
        self.steps = 0

    def learn(self, token_ids: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one epoch over the shuffled windows of the ragged texts."""
        windows, _ = self._model.windows(token_ids, offsets)
        order = np.random.default_rng(self.steps).permutation(len(windows))
        embedding_state, dense_state = zip(
            *map(self._model.split, (self._model.weights, self._mean, self._square))
        )
        for batch in _split_batches(order):
            symbols, d_embeddings, d_dense = self._model.sparse_gradient(windows[batch])
            self.steps += 1
            batch_state = [table.take(symbols, axis=0) for table in embedding_state]
            self._step(d_embeddings, *batch_state)
            self._step(d_dense, *dense_state)
            for table, rows in zip(embedding_state, batch_state):
                _as_row_view(table).put(symbols, _as_row_view(rows))

    def _step(
        self,
        gradient: np.ndarray,
        weights: np.ndarray,
        exp_avg: np.ndarray,
        exp_avg_sq: np.ndarray,
    ) -> None:
        # The epsilon terms keep the moment estimates of unused weights from decaying into slow subnormal numbers.
        exp_avg += 0.1 * (gradient + 1e-12 - exp_avg)
        exp_avg_sq += 0.01 * (gradient * gradient + 1e-8 - exp_avg_sq)
        learning_rate = (
            self._rate * (1 + (self._steps_before + self.steps) / 100) ** -0.5
        )
        bias_correction = (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        weights -= learning_rate * bias_correction * exp_avg / np.sqrt(exp_avg_sq)


def _assign_frequency_classes(probabilities: np.ndarray, n_classes: int) -> np.ndarray:
    """Bin subwords, sorted by descending frequency, into classes that split the remaining mass about equally."""
    cumulative = np.cumsum(probabilities)
    classes = np.zeros(len(probabilities), np.int64)
    start = 0
    for n_remaining in range(n_classes, 1, -1):
        assigned_mass = cumulative[start - 1] if start else 0
        start = min(
            np.searchsorted(
                cumulative, assigned_mass + (1 - assigned_mass) / n_remaining
            )
            + 1,
            len(classes),
        )
        classes[start:] += 1
    return classes


def _split_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_WINDOWS_PER_BATCH, len(rows), _WINDOWS_PER_BATCH))


def _as_row_view(matrix: np.ndarray) -> np.ndarray:
    """Return a view with each row as a single element, which is much faster to scatter."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}")


def _exp2_in_place(values: np.ndarray) -> np.ndarray:
    if values.max() > _MAX_EXPONENT or values.min() < -_MAX_EXPONENT:
        values.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=values)
    return np.exp2(values, out=values)


def _split_row_blocks(matrix: np.ndarray) -> np.ndarray:
    """Reshape a tall matrix into a stack of small row blocks, for which BLAS has faster kernels."""
    return matrix.reshape(-1, math.gcd(len(matrix), 192), matrix.shape[1])


def _block_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_split_row_blocks(left) @ np.ascontiguousarray(right)).reshape(
        len(left), -1
    )


def _transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` in row blocks."""
    return (_split_row_blocks(left).swapaxes(1, 2) @ _split_row_blocks(right)).sum(
        axis=0
    )


def _sum_last_axis(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis using a matrix-vector product, which is much faster than ``sum`` on a short axis."""
    size = values.shape[-1]
    return (values.reshape(-1, size) @ np.ones(size, values.dtype)).reshape(
        *values.shape[:-1], 1
    )
