"""A single-layer causal self-attention language model over subword ids, with manual backpropagation.

The model is small because it processes every corpus token on CPUs, once for training and once for scoring.
It uses a two-level hierarchical softmax that predicts a branch, then a leaf within that branch. Frequent subwords have
dedicated leaves; rare ones split a shared leaf's probability in proportion to their corpus counts, so the vocabulary's
probabilities sum to one. Adjacent ids share branches and leaves, so the model learns best when they have similar
spellings.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from ratingsflow.llm.ragged import lengths_to_offsets, slices, segment_sums

# Clip exponentials at this power of two to prevent overflow without an extra pass to find the maximum logit.
_MAX_EXPONENT = 50
_MASK_VALUE = np.float32(-1e4)
_EPSILON = np.float32(1e-20)
_SCORING_BATCH_SIZE = 192


def piecewise_exp(logits: np.ndarray) -> np.ndarray:
    """Approximate ``exp`` in place, linearly between powers of two, by manipulating float bits (Schraudolph, 1999).

    A softmax using this approximation still sums to one and is much faster.
    """
    logits *= math.log2(math.e)
    # In [512, 1024) the mantissa is a fixed-point number; the shift moves its integer part into the exponent bits.
    logits += 512 + 127
    bits = logits.clip(
        np.float32(512), np.float32(512 + 127 + _MAX_EXPONENT), out=logits
    ).view(np.uint32)
    bits <<= 9
    return logits


def _piecewise_log(values: np.ndarray) -> np.ndarray:
    mantissas, exponents = np.frexp(values)
    return (exponents + 2 * mantissas - 2) * math.log(2)


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. Each window scores ``stride`` tokens after ``overlap`` tokens of preceding context."""

    width: int = 16
    stride: int = 18
    overlap: int = 6
    branches: int = 32

    def __post_init__(self):
        if self.width % 2 or not 3 <= self.branches <= 255:
            raise ValueError(
                "The width must be even, and there must be from 3 to 255 branches."
            )

    @property
    def window(self) -> int:
        return self.overlap + self.stride

    @property
    def leaves(self) -> int:
        return self.branches**2

    def shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.leaves, self.width),
            "query_key": (self.width, self.width),
            "value": (self.width, self.width),
            "distance_bias": (self.window,),
            "branch": (self.branches, self.width + 1),
            "leaf": (self.branches, self.branches, self.width + 1),
        }

    def views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Return named, reshaped views into a flat parameter vector."""
        offsets = list(accumulate(map(math.prod, self.shapes().values()), initial=0))
        return {
            name: flat[a:b].reshape(shape)
            for (name, shape), a, b in zip(self.shapes().items(), offsets, offsets[1:])
        }


class _ForwardCache(NamedTuple):
    """Forward-pass activations cached for the backward pass. Fields from ``order`` onwards are sorted by branch."""

    inputs: np.ndarray
    context: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    order: np.ndarray
    hidden: np.ndarray
    cuts: list[slice]
    chosen: np.ndarray
    odds: np.ndarray
    totals: np.ndarray


class AttentionModel:
    """Causal self-attention language model.

    ``counts`` holds the corpus frequency of each subword id. The last id is the end-of-sequence (EOS) token, which is
    also used for left padding.
    """

    def __init__(
        self,
        architecture: ModelConfig,
        counts: np.ndarray,
        weights: np.ndarray | None = None,
        exp: Callable[[np.ndarray], np.ndarray] = piecewise_exp,
    ):
        self.architecture = architecture
        self.counts = counts
        self.end = len(counts) - 1
        self.exp = exp
        smoothed = counts + 0.5
        self.leaf_of = _assign_leaves(smoothed, architecture)
        leaf_mass = np.bincount(self.leaf_of, smoothed, architecture.leaves)
        self.log_share = np.log10(smoothed / leaf_mass[self.leaf_of])
        self.weights = (
            _init_weights(architecture, leaf_mass)
            if weights is None
            else weights.astype(np.float32)
        )
        distance = (
            architecture.overlap
            + np.arange(architecture.stride)[:, None]
            - np.arange(architecture.window)
        )
        self.distance = np.maximum(distance, 0)
        self.visible = distance >= 0

    def with_weights(self, weights: np.ndarray) -> AttentionModel:
        return AttentionModel(self.architecture, self.counts, weights, self.exp)

    def windows(
        self, sequences: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return overlapping windows of leaf ids, their target mask, and each sequence's window offsets.

        Every token of a sequence, including the final EOS, is an unmasked target in exactly one window.
        """
        stride = self.architecture.stride
        prefix_len = self.architecture.overlap + 1
        target_counts = np.array([len(ids) + 1 for ids in sequences])
        window_counts = -(-target_counts // stride)
        offsets = lengths_to_offsets(window_counts)
        starts = lengths_to_offsets(window_counts * stride + prefix_len)
        padded = np.full(starts[-1], self.leaf_of[self.end])
        for start, ids in zip(starts + prefix_len, sequences):
            padded[start : start + len(ids)] = self.leaf_of.take(ids)
        positions = (
            np.arange(offsets[-1]) - np.repeat(offsets[:-1], window_counts)
        ) * stride
        sliding_windows = np.lib.stride_tricks.sliding_window_view(
            padded, prefix_len + stride
        )
        target_mask = (
            np.arange(stride)
            < (np.repeat(target_counts, window_counts) - positions)[:, None]
        )
        return (
            sliding_windows[np.repeat(starts[:-1], window_counts) + positions],
            target_mask,
            offsets,
        )

    def log10_probabilities(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Return the log10 probability of each token sequence, including its EOS token."""
        windows, target_mask, offsets = self.windows(sequences)
        params = self._parameters()
        window_scores = np.empty(len(windows))
        for batch in slices(len(windows), _SCORING_BATCH_SIZE):
            cache = self._forward(params, windows[batch])
            level_log_probs = np.log(
                (cache.odds.take(cache.chosen) + _EPSILON) / cache.totals
            )
            scores = np.empty(len(cache.order))
            scores[cache.order] = level_log_probs[:, 0] + level_log_probs[:, 1]
            window_scores[batch] = np.einsum(
                "ws,ws->w",
                scores.reshape(-1, self.architecture.stride),
                target_mask[batch],
            )
        in_leaf_scores = (
            np.array([self.log_share.take(ids).sum() for ids in sequences])
            + self.log_share[self.end]
        )
        return segment_sums(window_scores, offsets) / np.log(10) + in_leaf_scores

    def _parameters(self) -> dict[str, np.ndarray]:
        """Return the parameters and tables precomputed from them. ``outputs`` stacks both softmax levels per branch."""
        params = self.architecture.views(self.weights)
        return params | {
            "queries": params["embedding"] @ params["query_key"],
            "mask": np.where(
                self.visible, params["distance_bias"][self.distance], _MASK_VALUE
            ),
            "outputs": np.concatenate(
                [
                    params["branch"][None].repeat(len(params["leaf"]), axis=0),
                    params["leaf"],
                ],
                axis=1,
            ),
        }

    def _forward(
        self, params: dict[str, np.ndarray], windows: np.ndarray
    ) -> _ForwardCache:
        width = self.architecture.width
        overlap = self.architecture.overlap
        branches = self.architecture.branches
        inputs = windows[:, :-1].astype(np.intp)
        targets = windows[:, overlap + 1 :].ravel()
        embedding = params["embedding"]
        query_ids = inputs[:, overlap:].copy()
        context = embedding.take(inputs, axis=0)
        current = embedding.take(query_ids.ravel(), axis=0)
        queries = params["queries"].take(query_ids, axis=0)
        attention = queries @ context.transpose(0, 2, 1)
        attention += params["mask"]
        attention = self.exp(attention)
        attention *= 1 / (_row_sums(attention) + _EPSILON)
        attn_output = (attention @ context).reshape(-1, width)

        order = np.argsort(targets, kind="stable")
        branch = targets[order] // branches
        hidden = np.ones((len(order), width + 1), np.float32)
        hidden[:, :width] = (current + attn_output @ params["value"]).take(
            order, axis=0
        )
        offsets = branch.searchsorted(
            np.arange(branches + 1, dtype=branch.dtype)
        ).tolist()
        branch_slices = list(map(slice, offsets, offsets[1:]))
        logits = np.empty((len(order), 2 * branches), np.float32)
        for weights, rows in zip(params["outputs"], branch_slices):
            hidden[rows].dot(weights.T, logits[rows])
        exp_logits = self.exp(logits).reshape(-1, 2, branches)
        target_indices = np.arange(0, exp_logits.size, branches).reshape(-1, 2)
        target_indices[:, 0] += branch
        target_indices[:, 1] += targets[order] - branch * branches
        sorted_fields = (
            order,
            hidden,
            branch_slices,
            target_indices,
            exp_logits,
            _row_sums(exp_logits)[:, :, 0] + _EPSILON,
        )
        return _ForwardCache(
            inputs, context, current, queries, attention, attn_output, *sorted_fields
        )

    def gradient(self, windows: np.ndarray, target_mask: np.ndarray) -> np.ndarray:
        """Return the gradient of the unmasked targets' negative log-likelihood, in the same layout as ``weights``."""
        width = self.architecture.width
        overlap = self.architecture.overlap
        branches = self.architecture.branches
        flat_grad = np.empty_like(self.weights)
        params = self._parameters()
        grads = self.architecture.views(flat_grad)
        cache = self._forward(params, windows)

        mask = target_mask.ravel()[cache.order, None].astype(np.float32)
        d_logits = np.multiply(
            cache.odds, (mask / cache.totals)[:, :, None], out=cache.odds
        ).reshape(len(mask), -1)
        d_logits.ravel()[cache.chosen] -= mask
        d_outputs = np.empty_like(params["outputs"])
        d_hidden_sorted = np.empty((len(mask), width), np.float32)
        for weights, d_weights, rows in zip(
            params["outputs"][:, :, :width].copy(), d_outputs, cache.cuts
        ):
            d_logits[rows].T.dot(cache.hidden[rows], d_weights)
            d_logits[rows].dot(weights, d_hidden_sorted[rows])
        grads["branch"][:], grads["leaf"][:] = (
            d_outputs[:, :branches].sum(axis=0),
            d_outputs[:, branches:],
        )
        inverse_order = np.empty_like(cache.order)
        inverse_order[cache.order] = np.arange(len(inverse_order))
        d_hidden = d_hidden_sorted.take(inverse_order, axis=0)

        grads["value"][:] = cache.mixed.T @ d_hidden
        d_attn_output = (d_hidden @ params["value"].T).reshape(cache.queries.shape)
        d_scores = d_attn_output @ cache.context.transpose(0, 2, 1)
        d_scores -= _row_sums(d_attn_output * cache.mixed.reshape(d_attn_output.shape))
        d_scores *= cache.attention
        grads["distance_bias"][:] = np.bincount(
            self.distance.ravel(), d_scores.sum(axis=0).ravel()
        )
        d_queries = (d_scores @ cache.context).reshape(-1, width)
        grads["query_key"][:] = cache.current.T @ d_queries

        d_context = cache.attention.transpose(0, 2, 1) @ d_attn_output
        d_context += d_scores.transpose(0, 2, 1) @ cache.queries
        d_context[:, overlap:] += (
            d_hidden + d_queries @ params["query_key"].T
        ).reshape(d_attn_output.shape)
        grads["embedding"][:] = 0
        # View adjacent float pairs as complex numbers to halve the number of scatter-add writes.
        grad_pairs = grads["embedding"].view(np.complex64)
        scatter_indices = (
            np.arange(grad_pairs.size)
            .reshape(grad_pairs.shape)
            .take(cache.inputs, axis=0)
        )
        np.add.at(
            grad_pairs.ravel(),
            scatter_indices.ravel(),
            d_context.view(np.complex64).ravel(),
        )
        return flat_grad


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis using a matrix product, which is several times faster than ``sum`` for a short axis."""
    length = values.shape[-1]
    return (values.reshape(-1, length) @ np.ones(length, np.float32)).reshape(
        *values.shape[:-1], 1
    )


def _assign_leaves(counts: np.ndarray, architecture: ModelConfig) -> np.ndarray:
    """Map each subword id to a softmax leaf.

    Seven eighths of the leaves are dedicated to the most frequent subwords. The remaining subwords are bucketed in id
    order into shared leaves of roughly equal total count. Leaves are numbered in order of their smallest subword id.
    """
    num_shared = architecture.leaves // 8
    num_dedicated = architecture.leaves - num_shared
    rank = np.argsort(np.argsort(-counts, kind="stable"))
    rare_counts = np.where(rank < num_dedicated, 0, counts)
    bucket = (
        (rare_counts.cumsum() - rare_counts) * num_shared // max(rare_counts.sum(), 1)
    )
    _, first_ids, group = np.unique(
        np.where(rank < num_dedicated, rank, num_dedicated + bucket),
        return_index=True,
        return_inverse=True,
    )
    return np.argsort(np.argsort(first_ids))[group].astype(np.uint16)


def _init_weights(architecture: ModelConfig, leaf_mass: np.ndarray) -> np.ndarray:
    """Initialize the feature weights randomly and the output layer to the unigram model via its bias (last column)."""
    size = sum(map(math.prod, architecture.shapes().values()))
    flat = np.random.default_rng(0).normal(0, 0.2, size).astype(np.float32)
    params = architecture.views(flat)
    mass = leaf_mass.reshape(architecture.branches, -1) + 1e-9
    params["distance_bias"][:] = -np.log1p(np.arange(architecture.window))
    params["branch"][:], params["leaf"][:] = 0, 0
    params["branch"][:, -1] = _piecewise_log(mass.sum(axis=1) / mass.sum())
    params["leaf"][:, :, -1] = _piecewise_log(mass / mass.sum(axis=1, keepdims=True))
    return flat
