"""A small causal self-attention network in NumPy, with sliding-window batching for its inputs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from types import SimpleNamespace

import numpy as np

from fraudlens.llm import arrays

_BATCH_TOKENS = 2048

# A float32 x reinterpreted as an integer is approximately log(x) * _BITS_PER_NAT + _BITS_OF_ONE.
_BITS_PER_NAT = 2**23 / math.log(2)
_BITS_OF_ONE = 127.0 * 2**23
# Logits are clipped to [-30, 30] so that softmax can skip the max-subtraction pass.
_BITS_RANGE = (_BITS_OF_ONE - 30 * _BITS_PER_NAT, _BITS_OF_ONE + 30 * _BITS_PER_NAT)


def context_windows(
    lengths: np.ndarray, context: int, overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of sliding windows over concatenated sequences of the given `lengths`.

    Each window after a sequence's first repeats `overlap` positions of the previous one as context
    only, so each position is counted exactly once. A batch holds the windows' sequence indices,
    their positions, and a mask over the positions after the overlap that is false for padding.
    """
    stride = context - overlap
    indices = np.arange(context)
    offsets = arrays.lengths_to_offsets(lengths)
    batch_size = max(_BATCH_TOKENS // stride, 1)
    clamped_idx = np.minimum.outer(indices, indices)
    valid_masks = np.tri(context, dtype=bool)
    extra_counts = np.maximum(-((context - lengths) // stride), 0)
    for first, counts, n_overlap in (
        (0, np.ones_like(lengths), 0),
        (1, extra_counts, overlap),
    ):
        seq_ids = arrays.parent_indices(counts)
        starts = offsets[seq_ids] + stride * arrays.concat_ranges(first, counts)
        for i in range(0, len(seq_ids), batch_size):
            batch_seq_ids = seq_ids[i : i + batch_size]
            start = starts[i : i + batch_size]
            last = np.minimum(offsets[batch_seq_ids + 1] - start, context) - 1
            positions = start.repeat(context).reshape(-1, context) + clamped_idx.take(
                last, axis=0
            )
            yield batch_seq_ids, positions, valid_masks[:, n_overlap:].take(
                last, axis=0
            )


def _exponentiate(bits: np.ndarray) -> np.ndarray:
    """Approximate exp for logits scaled to float32 bit patterns, overestimating by up to 7%.

    This is ten times as fast as `np.exp`. Softmax normalises by the sum of the same values, so its
    outputs still sum to 1. `bits` is overwritten in place to keep the data in the CPU cache.
    """
    flat, (low, high) = bits.reshape(-1), _BITS_RANGE
    if flat.min() < low or flat.max() > high:
        flat.clip(low, high, out=flat)
    flat.view(np.int32)[:] = flat
    return flat.reshape(bits.shape)


@cache
def _causal_mask(context: int, asked: int) -> np.ndarray:
    return np.tri(context, dtype=np.float32)[-asked:]


@cache
def _ones_matrix(*shape: int) -> np.ndarray:
    """Return ones for computing and broadcasting short row sums by matmul, far faster than `sum`."""
    return np.ones(shape, np.float32)


@cache
def _flat_indices(rows: int, columns: int) -> np.ndarray:
    return np.arange(rows * columns).reshape(rows, columns)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add `values` to the given `rows` of `table` in place, accumulating over duplicate indices.

    If the column count is even, each pair of columns is packed into one complex number.
    """
    if table.shape[1] % 2 == 0:
        complex_dtype = np.promote_types(table.dtype, np.complex64)
        table = table.view(complex_dtype)
        values = values.view(complex_dtype)
    np.add.at(
        table.ravel(),
        _flat_indices(*table.shape).take(rows, axis=0).ravel(),
        values.ravel(),
    )


@dataclass(frozen=True)
class AttentionNetwork:
    """A network architecture with an input vocabulary of size `symbols` and `classes` outputs.

    Token and position embeddings pass through one masked attention head with a residual
    connection, followed by a softmax. Weights are stored as one flat vector for easy averaging.
    """

    symbols: int
    classes: int
    width: int
    context: int

    def _shapes(self) -> dict[str, tuple[int, int]]:
        square = (self.width, self.width)
        return {
            "embedding": (self.symbols, self.width),
            "position": (self.context, self.width),
            "query_key": square,
            "value": square,
            "output": (self.classes, self.width),
            "bias": (self.classes, 1),
        }

    def _parts(self, flat: np.ndarray) -> SimpleNamespace:
        params = {}
        for name, (rows, columns) in self._shapes().items():
            params[name], flat = (
                flat[: rows * columns].reshape(rows, -1),
                flat[rows * columns :],
            )
        return SimpleNamespace(**params)

    def initial_weights(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return small random weights that predict roughly `class_priors` in every context."""
        n_params = sum(rows * columns for rows, columns in self._shapes().values())
        weights = (
            np.random.default_rng(seed).normal(0, 0.1, n_params).astype(np.float32)
        )
        self._parts(weights).bias[:, 0] = np.log(class_priors * self.classes)
        return weights

    def _forward(
        self, w: SimpleNamespace, inputs: np.ndarray, asked: int
    ) -> SimpleNamespace:
        """Compute the activations for the last `asked` positions of each window.

        `odds` holds one row of unnormalised class probabilities per position.
        """
        x = w.embedding.take(inputs, axis=0)
        x += w.position
        query_inputs = x[:, -asked:].reshape(-1, self.width)
        keys = x.mT.copy()
        queries = (query_inputs @ (w.query_key * _BITS_PER_NAT)).reshape(
            len(x), asked, -1
        )
        scores = queries @ keys
        scores += _BITS_OF_ONE
        attention = _exponentiate(scores)
        attention *= _causal_mask(self.context, asked)
        sums = attention.reshape(-1, self.context) @ _ones_matrix(
            self.context, self.width
        )
        attn_out = (attention @ x).reshape(query_inputs.shape)
        attn_out /= sums
        hidden = attn_out @ w.value
        hidden += query_inputs

        # Append a 1 to each hidden state to fold the bias into the matmul. Multiply per window,
        # because BLAS multiplies small matrices without copying them first.
        augmented = np.empty((len(x), asked, self.width + 1), x.dtype)
        augmented[..., :-1], augmented[..., -1] = hidden.reshape(len(x), asked, -1), 1
        scaled_projection = np.multiply(
            np.hstack([w.output, w.bias]).T, _BITS_PER_NAT, order="C"
        )
        scaled_projection[-1] += _BITS_OF_ONE
        odds = _exponentiate(augmented @ scaled_projection).reshape(-1, self.classes)
        return SimpleNamespace(
            x=x,
            keys=keys,
            attention=attention,
            totals=sums,
            seen=attn_out,
            hidden=hidden,
            odds=odds,
        )

    def log_probabilities(
        self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, given the inputs up to its position.

        `targets` are aligned with the last positions of each window.
        """
        exp_logits = self._forward(self._parts(weights), inputs, targets.shape[1]).odds
        target_exp = exp_logits.take(
            np.arange(0, exp_logits.size, self.classes) + targets.ravel()
        )
        return np.log(target_exp / (exp_logits @ _ones_matrix(self.classes))).reshape(
            targets.shape
        )

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood summed over targets in `loss_mask`."""
        flat_grad = np.zeros_like(weights)
        w = self._parts(weights)
        grad = self._parts(flat_grad)
        acts = self._forward(w, inputs, self.context)
        flat_x = acts.x.reshape(-1, self.width)

        # Apply the softmax normalisation to the narrow matrices instead of the wide `d_logits`.
        d_logits = acts.odds
        sums = acts.odds @ _ones_matrix(self.classes)
        d_logits.ravel()[
            np.arange(0, d_logits.size, self.classes) + targets.ravel()
        ] -= sums
        row_scale = loss_mask.ravel() / sums
        hidden_scale = row_scale.repeat(self.width).reshape(flat_x.shape)
        acts.hidden *= hidden_scale
        grad.bias[:, 0], grad.output[:] = row_scale @ d_logits, d_logits.T @ acts.hidden
        d_hidden = (d_logits.reshape(*inputs.shape, -1) @ w.output).reshape(
            flat_x.shape
        )
        d_hidden *= hidden_scale
        grad.value[:] = acts.seen.T @ d_hidden

        d_attn_out = d_hidden @ w.value.T.copy()
        d_attn_out /= acts.totals
        acts.seen *= d_attn_out
        d_attn_out = d_attn_out.reshape(acts.x.shape)
        d_scores = d_attn_out @ acts.keys
        d_scores -= (acts.seen @ _ones_matrix(self.width, self.context)).reshape(
            d_scores.shape
        )
        d_scores *= acts.attention
        d_queries = (d_scores @ acts.x).reshape(flat_x.shape)
        grad.query_key[:] = flat_x.T @ d_queries

        d_hidden += d_queries @ w.query_key.T.copy()
        d_hidden += (d_scores.mT @ acts.x).reshape(flat_x.shape) @ w.query_key
        d_x = d_hidden.reshape(acts.x.shape)
        d_x += acts.attention.mT @ d_attn_out
        grad.position[:] = d_x.sum(axis=0)
        _scatter_add_rows(grad.embedding, inputs, d_hidden)
        return flat_grad
