"""A single-layer, single-head causal self-attention network with backpropagation, in NumPy.

Each position embeds its subword and attends to itself and earlier positions, using a learned
bilinear score and a learned relative position bias. The embedding and the context vector feed a
hierarchical softmax, which first predicts the class of the next subword. Their sum also scores each
fork (internal tree node) on the path from the class to the subword, so the full distribution over
the vocabulary depends on the context.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from policymart.llm import ragged
from policymart.llm.subword_tree import TreePaths

_SQUARINGS = 4
# `_approx_exp` takes logits divided by this. Scaling weights is cheaper than scaling the products.
_EXP_SCALE = 2.0**_SQUARINGS


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. Windows of ``window`` subwords start every ``stride`` subwords.

    ``classes`` only controls how a prediction is split between the softmax and the tree below it.
    """

    width: int = 16
    window: int = 32
    stride: int = 24
    classes: int = 32

    def __post_init__(self) -> None:
        if min(self.width, self.classes) < 1 or not 0 < self.stride <= self.window:
            raise ValueError(
                "Sizes must be positive, and the stride at most the window"
            )

    @property
    def dense_rows(self) -> list[int]:
        """Weight matrix row counts for the query, the two output projections and the biases."""
        bias_rows = -(-(self.classes + self.window) // self.width)
        return [self.width, self.classes, self.classes, bias_rows]


class Windows(NamedTuple):
    """Sliding windows over a batch of texts. Text ``i`` has windows ``offsets[i]:offsets[i + 1]``.

    Each row of ``ids`` holds a window plus the next subword. Its last ``stride`` entries are the
    targets, and ``counted`` is their loss mask, which excludes padding. Each subword and each
    end-of-text token is therefore a target exactly once, and the overlap only provides context.
    """

    ids: np.ndarray
    counted: np.ndarray
    offsets: np.ndarray

    @classmethod
    def over(
        cls,
        ids: np.ndarray,
        offsets: np.ndarray,
        boundary_id: int,
        config: NetworkConfig,
    ) -> "Windows":
        """Split texts into windows, using ``boundary_id`` as the start, end and padding token."""
        lengths = np.diff(offsets)
        left_pad = config.window - config.stride + 1
        counts = lengths // config.stride + 1
        padded_offsets = ragged.lengths_to_offsets(left_pad + counts * config.stride)
        padded = np.full(padded_offsets[-1], boundary_id, ids.dtype)
        for dest, start, end in zip(padded_offsets + left_pad, offsets, offsets[1:]):
            padded[dest : dest + end - start] = ids[start:end]
        rel_starts = ragged.concat_ranges(np.zeros_like(counts), counts) * config.stride
        starts = np.repeat(padded_offsets[:-1], counts) + rel_starts
        windows = sliding_window_view(padded, config.window + 1)[starts]
        loss_mask = (
            np.arange(config.stride)
            <= (np.repeat(lengths, counts) - rel_starts)[:, None]
        )
        return cls(windows, loss_mask, ragged.lengths_to_offsets(counts))


class _Activations(NamedTuple):
    """Forward pass outputs. ``attention`` and ``context`` are not yet scaled by ``normaliser``."""

    embedded: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    normaliser: np.ndarray
    context: np.ndarray
    probabilities: np.ndarray


class Network:
    """Layers as views into one ``weights`` matrix: a row per subword and fork, then dense rows."""

    def __init__(self, config: NetworkConfig, weights: np.ndarray) -> None:
        self.shape, self.weights = config, weights
        embedding_rows = len(weights) - sum(config.dense_rows)
        split_indices = embedding_rows + np.cumsum([0, *config.dense_rows[:-1]])
        *matrices, biases = np.split(weights, split_indices)
        self._embedding, self._query, self._direct, self._attended = matrices
        self._biases = biases.reshape(-1)
        positions = np.arange(config.window)
        self._distance = positions[-config.stride :, None] - positions
        self._causal = self._distance >= 0

    @classmethod
    def untrained(
        cls, config: NetworkConfig, vocab_size: int, seed: int, forks: int = 0
    ) -> "Network":
        """Initialise small random weights and zero biases. Forks start at their count priors."""
        size = (vocab_size + forks + sum(config.dense_rows), config.width)
        weights = np.random.default_rng(seed).normal(0, 0.2, size).astype(np.float32)
        weights[vocab_size : vocab_size + forks] = 0
        weights[-config.dense_rows[-1] :] = 0
        return cls(config, weights)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return next-subword class probabilities for each window's last ``stride`` positions."""
        return self._forward(windows).probabilities

    def log_probabilities(
        self, windows: np.ndarray, classes: np.ndarray, paths: TreePaths
    ) -> np.ndarray:
        """Return the natural log probability of each subword given by ``classes`` and ``paths``."""
        state = self._forward(windows)
        *_, margins = self._branch(
            state.own + state.context * state.normaliser[:, None], paths
        )
        branch_log_probs = np.minimum(margins, 0) - np.log1p(np.exp(-np.abs(margins)))
        path_log_probs = np.bincount(paths.positions, branch_log_probs, classes.size)
        class_log_probs = np.log(state.probabilities.take(flat_class_indices(classes)))
        return (class_log_probs + path_log_probs).reshape(classes.shape)

    def gradient(
        self,
        windows: np.ndarray,
        classes: np.ndarray,
        loss_mask: np.ndarray,
        paths: TreePaths | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the mean loss on ``classes`` as row indices and values.

        If ``paths`` is given, the loss is computed on the subwords rather than just their classes.
        Arrays are freed right after their last use, so that later allocations reuse cached memory.
        """
        embedded, inputs, queries, attention, normaliser, context, d_logits = (
            self._forward(windows)
        )
        d_logits.reshape(-1)[flat_class_indices(classes)] -= 1
        loss_scale = np.float32(1 / np.count_nonzero(loss_mask))
        d_logits *= loss_mask.reshape(-1) * loss_scale

        d_classes = d_logits.sum(axis=1)
        d_direct = d_logits @ inputs
        d_inputs = d_logits.T @ self._direct
        d_logits *= normaliser
        d_attended = d_logits @ context
        d_context = d_logits.T @ self._attended
        del d_logits

        forks, d_forks = np.zeros(0, np.intp), inputs[:0]
        if paths is not None and len(paths.forks):
            hidden = inputs + context * normaliser[:, None]
            forks, d_forks, d_hidden = self._fork_gradient(hidden, paths, loss_scale)
            d_inputs += d_hidden
            d_hidden *= normaliser[:, None]
            d_context += d_hidden
            del hidden, d_hidden

        context *= d_context
        d_context = d_context.reshape(queries.shape)
        d_scores = d_context @ embedded.mT
        d_scores -= (_row_sums(context) * normaliser).reshape(*queries.shape[:2], 1)
        d_scores *= attention
        d_embedded = attention.mT @ d_context
        del attention, context, d_context

        d_queries = (d_scores @ embedded).reshape(inputs.shape)
        queries *= _EXP_SCALE
        d_embedded += d_scores.mT @ queries
        d_inputs += d_queries @ self._query.T
        d_embedded[:, -self.shape.stride :] += d_inputs.reshape(queries.shape)

        d_distance = np.bincount(
            self._distance[self._causal], d_scores.sum(axis=0)[self._causal]
        )
        d_biases = np.zeros_like(self._biases)
        d_biases[: self.shape.classes] = d_classes
        d_biases[-self.shape.window :] = d_distance
        subwords, d_embedding = _sum_by_key(
            windows.reshape(-1), d_embedded.reshape(-1, inputs.shape[1])
        )
        grads = [
            d_embedding,
            d_forks,
            inputs.T @ d_queries,
            d_direct,
            d_attended,
            d_biases,
        ]
        return (
            np.concatenate(
                [subwords, forks, np.arange(len(self._embedding), len(self.weights))]
            ),
            np.concatenate(
                [grad.reshape(-1, inputs.shape[1]) for grad in grads], dtype=np.float32
            ),
        )

    def _branch(self, hidden: np.ndarray, paths: TreePaths) -> tuple[np.ndarray, ...]:
        """Return the fork weights, hidden state and log odds of each branch in ``paths``."""
        weights = self._embedding.take(paths.forks, axis=0)
        states = hidden.take(paths.positions, axis=0)
        scores = np.einsum("ij,ij->i", weights, states)
        return weights, states, paths.log_odds + paths.signs * scores

    def _fork_gradient(
        self, hidden: np.ndarray, paths: TreePaths, loss_scale: float
    ) -> tuple[np.ndarray, ...]:
        """Return the forks in ``paths`` and the loss gradients for their weights and ``hidden``."""
        weights, states, margins = self._branch(hidden, paths)
        errors = (paths.signs * (np.tanh(margins / 2) - 1) * (loss_scale / 2))[:, None]
        weights *= errors
        states *= errors
        d_hidden_sorted = np.zeros_like(hidden)
        d_hidden = np.empty_like(hidden)
        for size, end in zip(paths.level_sizes, np.cumsum(paths.level_sizes)):
            d_hidden_sorted[:size] += weights[end - size : end]
        d_hidden[paths.order] = d_hidden_sorted
        return *_sum_by_key(paths.forks, states), d_hidden

    def _forward(self, windows: np.ndarray) -> _Activations:
        config = self.shape
        embedded = self._embedding.take(windows, axis=0)
        inputs = embedded[:, -config.stride :].reshape(-1, config.width)
        queries = (inputs @ (self._query / _EXP_SCALE)).reshape(
            -1, config.stride, config.width
        )
        attention = queries @ embedded.mT
        attention += 1
        _approx_exp(attention)
        attention *= (
            self._causal * np.exp(self._biases[-config.window :])[self._distance]
        )
        normaliser = 1 / _row_sums(attention.reshape(-1, config.window))
        context = (attention @ embedded).reshape(inputs.shape)
        logits = self._attended / _EXP_SCALE @ context.T
        logits *= normaliser
        logits += self._direct / _EXP_SCALE @ inputs.T
        logits += 1 + self._biases[: config.classes, None] / _EXP_SCALE
        probs = _approx_exp(logits)
        probs *= 1 / probs.sum(axis=0)
        return _Activations(
            embedded, inputs, queries, attention, normaliser, context, probs
        )


def flat_class_indices(classes: np.ndarray) -> np.ndarray:
    """Return the index of each position's class in the flattened output of `Network.predict`."""
    return classes.reshape(-1) * classes.size + np.arange(classes.size)


def _approx_exp(values: np.ndarray) -> np.ndarray:
    """Approximate ``exp(x)`` in place, up to a constant factor, given ``1 + x / _EXP_SCALE``.

    The exact function can be much slower. This raises the second-order Taylor expansion of
    ``exp(x / _EXP_SCALE)`` to the power ``_EXP_SCALE``. A softmax normalises by the sum of the same
    function, so its probabilities still sum to 1.
    """
    values.clip(0, 3, out=values)
    np.square(values, out=values)
    values += 1
    for _ in range(_SQUARINGS):
        np.square(values, out=values)
    return values


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values @ np.ones(values.shape[1], values.dtype)


def _sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of the rows for each key."""
    # Sorting keys packed with their indices is several times faster than a stable argsort.
    packed = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    keys, order = packed >> 32, packed & 0xFFFFFFFF
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(rows.take(order, axis=0), starts)
