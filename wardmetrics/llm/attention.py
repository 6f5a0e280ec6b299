"""A small causal self-attention language model in NumPy.

One attention layer with a residual connection (Vaswani et al., 2017) maps each window of token ids
to one hidden state per position. A hierarchical softmax (Morin and Bengio, 2005) computes the next
token's probability as a product of binary decisions along a Huffman tree path. The path length is
roughly the token's information content in bits, whereas a flat softmax scores the whole vocabulary.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from wardmetrics.llm.common.ragged import Ragged, lengths_to_offsets
from wardmetrics.llm.common.training import Weights

# Attention logits are clipped to this magnitude to prevent overflow in exp.
_MAX_LOGIT = 30.0
# Attention batch size, small enough to fit in the CPU cache.
_WINDOWS_PER_BATCH = 240


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions.

    Scoring windows start every ``stride`` tokens, so after a text's first window each token has
    more than ``window - stride`` tokens of context.
    """

    width: int = 16
    window: int = 16
    stride: int = 12

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window or self.width % 2:
            raise ValueError("The stride must fit the window, and the width be even")


class Windows(NamedTuple):
    """Sliding windows over concatenated texts. The ``own`` mask selects each target once."""

    inputs: np.ndarray
    targets: np.ndarray
    own: np.ndarray

    @classmethod
    def over(cls, texts: Ragged, size: int, stride: int) -> "Windows":
        """Build windows. All texts must end with the same EOS token, which also serves as BOS."""
        counts = 1 + (np.maximum(texts.lengths - size, 0) + stride - 1) // stride
        window_indices = Ragged.ranges(np.zeros(len(texts), np.int64), counts)
        starts = texts.offsets[window_indices.owners] + window_indices.values * stride
        remaining = texts.offsets[window_indices.owners + 1] - starts
        positions = np.arange(size)
        overlap = np.where(window_indices.values == 0, 0, size - stride)
        padding = np.zeros(size, texts.values.dtype)
        stream = np.concatenate([texts.values[-1:], texts.values, padding])
        spans = np.lib.stride_tricks.sliding_window_view(stream, size + 1)[starts]
        target_mask = (positions >= overlap[:, None]) & (positions < remaining[:, None])
        return cls(spans[:, :-1], spans[:, 1:], target_mask)


class _ForwardCache(NamedTuple):
    """Activations saved for the backward pass. ``attention`` has shape (key, window, query)."""

    rows: np.ndarray
    inputs: np.ndarray
    attention: np.ndarray


class _PathDecisions(NamedTuple):
    """Binary decisions along the Huffman paths of a set of distinct tokens.

    At each node, the odds of the correct branch are ``odds * exp(towards @ state)``. ``by_id``
    yields each token's slice of the decisions and its slice of the occurrences sorted by token id.
    """

    rows: np.ndarray
    turns: np.ndarray
    towards: np.ndarray
    odds: np.ndarray
    by_id: Iterator[tuple[slice, slice]]


class Network:
    """The model architecture, derived from token counts. Weights are passed in separately.

    With ``choices`` weights at their initial value of zero, it predicts smoothed token frequencies.
    Each token with a nonzero count has its own vector, as does each node on its path. Other tokens
    and nodes cannot be trained and share row 0.
    """

    def __init__(self, counts: np.ndarray, config: ModelConfig):
        self.shape = config
        self._input_rows = np.cumsum(counts > 0) * (counts > 0)
        paths, self._turns, log_odds = _build_huffman_paths(counts + 0.5)
        used = np.bincount(paths.values, counts[paths.owners]) > 0
        self._paths = paths.with_values(
            (np.cumsum(used) * used)[paths.values].astype(np.int32)
        )
        self._biases = (log_odds[paths.values] * self._turns).astype(np.float32)
        self._path_biases = paths.with_values(self._biases).sums()
        num_rows = max(self._input_rows.max(), self._paths.values.max()) + 1
        self._pairs_of_row = np.arange(num_rows * config.width // 2).reshape(
            num_rows, -1
        )

    def initial_weights(self, seed: int = 0) -> Weights:
        rng = np.random.default_rng(seed)
        config = self.shape

        def init_normal(num_rows: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (num_rows, config.width)).astype(np.float32)

        # Inputs serve as keys: with one head, the key projection folds into the query projection.
        return {
            "ids": init_normal(self._input_rows.max() + 1, 0.2),
            "positions": init_normal(config.window, 0.2),
            "queries": init_normal(config.width, 0.1),
            "values": init_normal(config.width, 0.1),
            "choices": init_normal(self._paths.values.max() + 1, 0.0),
        }

    def log_probabilities(self, weights: Weights, texts: Ragged) -> Ragged:
        """Return each token's natural log probability given the preceding tokens in its text."""
        windows = Windows.over(texts, self.shape.window, self.shape.stride)
        is_first_window = windows.own[:, 0]
        # A text's first window predicts at every position; later windows skip the overlap.
        groups = [
            (is_first_window, 0),
            (~is_first_window, self.shape.window - self.shape.stride),
        ]
        targets = [windows.targets[mask, first:] for mask, first in groups]
        states = np.empty(
            (sum(map(np.size, targets)), self.shape.width), weights["ids"].dtype
        )
        for (mask, first), part in zip(
            groups, np.split(states, [targets[0].size]), strict=True
        ):
            inputs = windows.inputs[mask]
            window_states = part.reshape(
                -1, self.shape.window - first, self.shape.width
            )
            for batch in _batch_slices(len(inputs)):
                self._attend(weights, inputs[batch], window_states[batch])

        log_probs = self._log_chances(
            weights, states, np.concatenate(targets, axis=None)
        )
        result = np.empty(windows.own.shape)
        for (mask, first), part in zip(
            groups, np.split(log_probs, [targets[0].size]), strict=True
        ):
            result[mask, first:] = part.reshape(-1, self.shape.window - first)
        return texts.with_values(result[windows.own])

    def gradients(self, weights: Weights, windows: Windows) -> Weights:
        """Return gradients of the negative log-likelihood summed over the ``own`` targets."""
        states = np.empty((*windows.own.shape, self.shape.width), weights["ids"].dtype)
        batches = _batch_slices(len(states))
        caches = [self._attend(weights, windows.inputs[b], states[b]) for b in batches]

        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        grad_states, indices = self._pull_choices(
            weights, states, windows, grads["choices"]
        )
        for batch, forward_cache in zip(batches, caches, strict=True):
            self._backward(
                weights, forward_cache, grad_states.take(indices[batch], axis=0), grads
            )
        return grads

    def _attend(
        self, weights: Weights, token_ids: np.ndarray, states: np.ndarray
    ) -> _ForwardCache:
        """Apply causal attention, filling ``states`` for the trailing positions of each window."""
        rows = self._input_rows.take(token_ids)
        first = self.shape.window - states.shape[1]
        inputs = weights["ids"].take(rows, axis=0)
        inputs += weights["positions"]
        attention = _key_dot_products(inputs, inputs[:, first:], weights["queries"])
        np.exp(attention.clip(-_MAX_LOGIT, _MAX_LOGIT, attention), attention)
        attention *= _causal_mask(self.shape.window, first)[:, : len(token_ids)]
        attention /= attention.sum(axis=0)
        context = attention.transpose(1, 2, 0) @ inputs
        np.matmul(self._flat(context), weights["values"], self._flat(states))
        states += inputs[:, first:]
        return _ForwardCache(rows, inputs, attention)

    def _choices(self, weights: Weights, targets: np.ndarray) -> _PathDecisions:
        """Gather decisions per token. Its occurrences share a path, so one matmul covers them."""
        counts = np.bincount(targets)
        unique_ids = np.flatnonzero(counts)
        steps = Ragged.ranges(
            self._paths.offsets[unique_ids], self._paths.lengths[unique_ids]
        )
        rows = self._paths.values[steps.values]
        signs = self._turns[steps.values, None]
        paths = starmap(slice, pairwise(steps.offsets.tolist()))
        occurrences = starmap(
            slice, pairwise(lengths_to_offsets(counts[unique_ids]).tolist())
        )
        vectors = weights["choices"][rows] * signs
        odds = np.exp(self._biases[steps.values, None])
        return _PathDecisions(
            rows, signs, vectors, odds, zip(paths, occurrences, strict=True)
        )

    def _log_chances(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's log probability under the hierarchical softmax.

        The correct branch has probability ``odds / (odds + exp(-towards @ state))``.
        """
        decisions = self._choices(weights, targets)
        order = targets.argsort(kind="stable")
        negated_weights = -decisions.towards
        denominators = np.empty(len(targets), states.dtype)
        with np.errstate(over="ignore"):
            for path, occurrences in decisions.by_id:
                factors = negated_weights[path].dot(
                    states.take(order[occurrences], 0).T
                )
                np.exp(factors, factors)
                factors += decisions.odds[path]
                np.multiply.reduce(factors, out=denominators[occurrences])
        log_denominators = np.empty_like(denominators)
        log_denominators[order] = np.log(
            np.minimum(denominators, np.finfo(states.dtype).max)
        )
        return self._path_biases.take(targets) - log_denominators

    def _pull_choices(
        self, weights: Weights, states: np.ndarray, windows: Windows, grads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Accumulate into ``grads`` the gradient of every node on each target's path.

        Returns the state gradients sorted by target, and each position's index into them.
        """
        selected = np.flatnonzero(windows.own)
        targets = windows.targets.ravel()[selected]
        nodes = self._choices(weights, targets)
        selected = selected[targets.argsort(kind="stable")]
        # The wrong branch has probability ``inv_odds / (inv_odds + exp(towards @ state))``.
        inv_odds = 1 / nodes.odds
        grad_nodes = np.empty_like(nodes.towards)
        scaled = -inv_odds * nodes.towards
        buffer = self._flat(states).take(np.append(selected, 0), 0)
        with np.errstate(over="ignore"):
            for path, occurrences in nodes.by_id:
                vectors = buffer[occurrences]
                errors = nodes.towards[path].dot(vectors.T)
                np.exp(errors, errors)
                errors += inv_odds[path]
                np.reciprocal(errors, errors).dot(vectors, grad_nodes[path])
                errors.T.dot(scaled[path], vectors)
        self._add_by_row(grads, nodes.rows, grad_nodes * (-inv_odds * nodes.turns))
        # Positions past the end of a text share the last row, which holds a zero gradient.
        buffer[-1], indices = 0, np.full(windows.own.shape, len(selected))
        indices.ravel()[selected] = np.arange(len(selected))
        return buffer, indices

    def _backward(
        self,
        weights: Weights,
        activations: _ForwardCache,
        grad_states: np.ndarray,
        grads: Weights,
    ) -> None:
        """Backpropagate through the residual, value, query and key paths, adding to ``grads``."""
        rows, inputs, attention = activations
        value_proj_t = weights["values"].T.copy()
        query_proj_t = weights["queries"].T.copy()
        grad_logits = _key_dot_products(inputs, grad_states, value_proj_t)
        grad_logits -= np.einsum("kwq,kwq->wq", grad_logits, attention)
        grad_logits *= attention
        grad_values = self._flat(attention.swapaxes(0, 1) @ grad_states)
        grad_queries = self._flat(grad_logits.transpose(1, 2, 0) @ inputs)
        grads["values"] += self._flat(inputs).T @ grad_values
        grads["queries"] += self._flat(inputs).T @ grad_queries

        grad_inputs = (
            self._flat(grad_logits.swapaxes(0, 1) @ inputs) @ weights["queries"]
        )
        grad_inputs += grad_values @ value_proj_t
        grad_inputs += grad_queries @ query_proj_t
        grad_inputs += self._flat(grad_states)
        self._add_by_row(grads["ids"], rows.ravel(), grad_inputs)
        grads["positions"] += grad_inputs.reshape(inputs.shape).sum(axis=0)

    def _flat(self, vectors: np.ndarray) -> np.ndarray:
        return vectors.reshape(-1, self.shape.width)

    def _add_by_row(
        self, sums: np.ndarray, rows: np.ndarray, vectors: np.ndarray
    ) -> None:
        # View the floats as complex numbers to scatter-add two columns per operation.
        complex_dtype = np.result_type(vectors, np.complex64)
        indices = self._pairs_of_row.take(rows, axis=0).ravel()
        np.add.at(
            sums.view(complex_dtype).ravel(),
            indices,
            vectors.view(complex_dtype).ravel(),
        )


def _batch_slices(num_windows: int) -> list[slice]:
    return [
        slice(i, i + _WINDOWS_PER_BATCH)
        for i in range(0, num_windows, _WINDOWS_PER_BATCH)
    ]


def _key_dot_products(
    keys: np.ndarray, vectors: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Return dot products of keys and projected vectors, with shape (key, window, vector).

    Putting the key axis first lets softmax sum a few long rows instead of many short ones.
    """
    products = np.empty((keys.shape[1], *vectors.shape[:2]), keys.dtype)
    np.matmul(keys, projection.T @ vectors.mT, products.swapaxes(0, 1))
    return products


@cache
def _causal_mask(window: int, first: int) -> np.ndarray:
    """Return a (key, window, query) mask that zeroes future keys, for queries from ``first`` on."""
    return (
        np.tri(window, dtype=np.float32)
        .T[:, None, first:]
        .repeat(_WINDOWS_PER_BATCH, axis=1)
    )


def _build_huffman_paths(
    frequencies: np.ndarray,
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return leaf-to-root paths, their branch signs (1 or -1), and each node's log odds of 1.

    Paths list internal nodes, which are numbered from the root by decreasing frequency.
    """
    num_leaves = len(frequencies)
    heap = sorted(zip(frequencies.tolist(), range(num_leaves), strict=True))
    root = 2 * num_leaves - 2
    parent = np.full(root + 1, root)
    signs = np.ones(root + 1, np.int8)
    odds = np.empty(num_leaves - 1)
    for node in range(num_leaves, root + 1):
        (low_freq, low_child), (high_freq, high_child) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        parent[low_child] = parent[high_child] = node
        signs[low_child], odds[root - node] = -1, high_freq / low_freq
        heapq.heappush(heap, (low_freq + high_freq, node))

    levels = [np.arange(num_leaves)]
    while (levels[-1] != root).any():
        levels.append(parent[levels[-1]])
    ancestors = np.stack(levels, axis=1)
    below_root = ancestors != root
    nodes = ancestors[below_root]
    paths = Ragged.from_lengths(root - parent[nodes], below_root.sum(axis=1))
    return paths, signs[nodes], np.log(odds)
