"""Fast, tight upper bounds on the scores of a batch of queries in each cell of a region.

The bounding box of a cell with mixed genres is loose, as it assumes that one item has all of them. Scoring the cell's
few prototypes (its distinct subvectors outside the highest-variance part) gives a tighter bound.
"""

from __future__ import annotations

import numpy as np

from ratingsflow.operators.search.index import Cells
from ratingsflow.operators.search.kernel import float32_error_bound

_SCORE_BATCH_SIZE = 1 << 20


class ScoreUpperBounds:
    """Upper bounds in float32, accurate to within each query's ``error``. Overflow yields infinity or NaN."""

    def __init__(self, vectors: np.ndarray, sparse_norms: np.ndarray, cells: Cells):
        self.part = cells.varied_part
        self.varied = cells.parts[self.part]
        vectors_f32 = vectors.astype(np.float32)
        self.shared, subvectors = (
            np.delete(vectors_f32, self.varied, axis=1),
            vectors_f32[:, self.varied],
        )
        self.signed = (
            np.hstack([subvectors.clip(0), subvectors.clip(None, 0)])
            if subvectors.min() < 0
            else subvectors.copy()
        )
        self.lengths = np.float32(
            [np.linalg.norm(vectors[:, self.varied], axis=1), sparse_norms]
        )
        max_abs = np.maximum(cells.high, -cells.low).max(axis=0).astype(np.float32)
        magnitudes = (
            np.abs(vectors_f32) @ max_abs
            + cells.longest[:, [self.part, -1]].max(axis=0) @ self.lengths
        )
        self.error = float32_error_bound(magnitudes, len(max_abs))

    def of(self, cells: Cells, prototypes: list[np.ndarray]) -> np.ndarray:
        """Return a bound per cell and query: the best prototype score plus a box or norm bound on other components."""
        offsets = np.cumsum([0, *map(len, prototypes)])
        stacked = np.vstack(prototypes).astype(np.float32)
        box = np.hstack(
            [cells.high[:, self.varied], cells.low[:, self.varied]], dtype=np.float32
        )
        max_norms = cells.longest.astype(np.float32)
        bounds = box[:, : self.signed.shape[1]] @ self.signed.T
        np.minimum(bounds, max_norms[:, [self.part]] * self.lengths[0], out=bounds)
        if max_norms[:, -1].any():
            bounds += max_norms[:, [-1]] * self.lengths[1]
        batch_size = max(_SCORE_BATCH_SIZE // len(stacked), 64)
        for start in range(0, len(self.shared) if stacked.size else 0, batch_size):
            scores = stacked @ self.shared[start : start + batch_size].T
            for cell, (first, end) in enumerate(zip(offsets, offsets[1:])):
                bounds[cell, start : start + batch_size] += scores[first:end].max(
                    axis=0
                )
        return bounds
