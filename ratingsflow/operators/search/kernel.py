"""Per-task kernels that score queries against one block of items by matrix product and select the best matches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from ratingsflow.functions.batches import to_matrix, expand_ranges
from ratingsflow.functions.numbers import RANKING_DECIMALS
from ratingsflow.operators.components import build_spanning_forest

_SCORE_BATCH_SIZE = 1 << 18
_MIN_STRIPES = 128

# Scoring a single pair costs as much as this many entries of a matrix product.
_PAIR_COST = 16
# Above this magnitude, summation order affects the decimals used for ranking, so all scores must be summed the same way.
_MAX_PREFILTER_MAGNITUDE = 1e4


def best_matches(queries: pa.Table, block: pa.Table) -> Iterator[pa.Table]:
    """Yield each query's top ``k`` items that score at least its ``floor``."""
    if np.ptp(queries["k"].to_numpy()):
        queries = queries.sort_by("k")
    items = _extract_items(block)
    k_values = queries["k"].to_numpy()
    thresholds = queries["floor"].to_numpy()
    candidates, fallback_rows = _prefilter_candidates(queries, items, block)
    for batch, item_ids, scores in (
        _products(queries.take(fallback_rows), items, block)
        if len(fallback_rows)
        else ()
    ):
        mask = _top_k_candidate_mask(
            scores,
            thresholds[fallback_rows[batch]],
            int(k_values[fallback_rows[batch][-1]]),
        )
        rows, columns = np.divmod(np.flatnonzero(mask), len(item_ids))
        candidates.append(
            (fallback_rows[batch][rows], item_ids[columns], scores[rows, columns])
        )
    rows, item_ids, scores, ranks = rank_top_k(candidates, k_values)
    query_columns = {
        name: queries[name].take(rows) for name in ("query_id", "metric", "k")
    }
    yield pa.table(
        query_columns | {"rank": ranks, "item_id": item_ids, "score": scores}
    )


def rank_top_k(
    candidates: list[tuple[np.ndarray, ...]], k_values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge batches of ``rows, item_ids, scores`` and return each row's top k entries in order, with their ranks."""
    rows, item_ids, scores = map(np.concatenate, zip(*candidates))
    # Pack row and score into one complex key, so a single sort handles both and benefits from presorted batches.
    keys = (
        np.column_stack([rows, -np.rint(scores * 10.0**RANKING_DECIMALS)])
        .view(np.complex128)
        .ravel()
    )
    order = keys.argsort(kind="stable")
    keys = keys[order]
    equals_next = keys[1:] == keys[:-1]
    tied = np.flatnonzero(np.append(equals_next, False) | np.append(False, equals_next))
    order[tied] = order[tied][
        np.lexsort((item_ids[order[tied]], np.append(0, (~equals_next).cumsum())[tied]))
    ]
    counts = np.bincount(rows)
    ranks = (
        np.arange(1, len(rows) + 1) - np.repeat(counts.cumsum() - counts, counts)
    ).astype(np.int32)
    in_top_k = ranks <= k_values[rows[order]]
    top_indices = order[in_top_k]
    return (
        rows[top_indices],
        item_ids[top_indices],
        scores[top_indices],
        ranks[in_top_k],
    )


def links(queries: pa.Table, block: pa.Table) -> Iterator[pa.Table]:
    """Yield a spanning forest of the query-item pairs that score at least the query's ``floor``."""
    query_ids = queries["query_id"].to_numpy()
    thresholds = queries["floor"].to_numpy()
    forests = []
    for batch, item_ids, scores in _products(queries, _extract_items(block), block):
        rows, columns = np.nonzero(scores >= thresholds[batch, None])
        forests.append(build_spanning_forest(query_ids[batch][rows], item_ids[columns]))
    yield pa.table(build_spanning_forest(*np.hstack(forests)), ["left", "right"])


def _top_k_candidate_mask(
    scores: np.ndarray, thresholds: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores that reach its threshold. It may include a few extra entries."""
    thresholds = np.maximum(thresholds, _estimate_thresholds(scores, thresholds, k))
    mask = scores > (thresholds - _tie_tolerance(thresholds))[:, None]
    if np.count_nonzero(mask) > 2 * k * len(scores):
        oversized_rows = np.flatnonzero(np.count_nonzero(mask, axis=1) > 2 * k)
        keys = scores[oversized_rows].round(RANKING_DECIMALS)
        kth_score = np.partition(keys, -k, axis=1)[:, [-k]]
        mask[oversized_rows] &= (keys > kth_score) | (
            (keys == kth_score) & ((keys == kth_score).cumsum(1, np.int32) <= k)
        )
    return mask


def _estimate_thresholds(
    scores: np.ndarray, thresholds: np.ndarray, k: int
) -> np.ndarray:
    """Return a lower bound on each row's k-th best score. Only computed if some row has no threshold yet."""
    num_stripes = max(4 * k, _MIN_STRIPES)
    if scores.shape[1] < 2 * num_stripes or not np.isinf(thresholds).any():
        return np.full(len(scores), -np.inf)
    # The maxima of disjoint stripes belong to different items, so they give a lower bound without sorting the row.
    maxima = (
        scores[:, : scores.shape[1] // num_stripes * num_stripes]
        .reshape(len(scores), -1, num_stripes)
        .max(axis=1)
    )
    return np.partition(maxima, -k, axis=1)[:, -k]


def _tie_tolerance(thresholds: np.ndarray) -> np.ndarray:
    return 2 * 10.0**-RANKING_DECIMALS + 1e-14 * np.abs(thresholds)


def _extract_items(block: pa.Table) -> pa.Table:
    """Return the item rows (those with a null ``query_id``), sorted by ``item_id``."""
    num_items = block["query_id"].null_count
    is_item = block["query_id"].is_null()
    items = (
        block.slice(0, num_items)
        if is_item.to_numpy()[:num_items].all()
        else block.filter(is_item)
    )
    item_ids = items["item_id"].to_numpy()
    return items.sort_by("item_id") if (item_ids[1:] < item_ids[:-1]).any() else items


def _prefilter_candidates(
    queries: pa.Table, items: pa.Table, block: pa.Table
) -> tuple[list[tuple[np.ndarray, ...]], np.ndarray]:
    """Find top-k candidates in float32, allowing for rounding error, and rescore only those in full precision.

    Also returns the indices of the queries that must fall back to a full-precision matrix product, such as those
    with too many candidates.
    """
    if "rare" in items.column_names and len(_explode_sparse_entries(items)):
        return [], np.arange(len(queries))
    query_vectors = to_matrix(queries["vector"])
    item_vectors = to_matrix(items["vector"])
    item_ids = items["item_id"].to_numpy()
    k_values = queries["k"].to_numpy()
    thresholds = queries["floor"].to_numpy()
    apply_exclusions = _build_exclusion_filter(queries, item_ids, block)
    batch_size = max(_SCORE_BATCH_SIZE // len(items), 64)
    candidates = []
    needs_fallback = np.empty(len(queries), bool)
    with np.errstate(over="ignore", invalid="ignore"):
        # Components that are constant across items only offset a query's scores, so adjust its threshold instead.
        low = item_vectors.min(axis=0)
        high = item_vectors.max(axis=0)
        varying_dims = np.flatnonzero(low != high)
        constants = np.where(low == high, low, 0.0)
        items_f32 = item_vectors.T[varying_dims].astype(np.float32)
        max_abs = np.maximum(high, -low).astype(np.float32)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(queries), batch_size)
        ):
            queries_f32, max_k = query_vectors[batch].astype(np.float32), int(
                k_values[batch][-1]
            )
            scores, magnitudes = (
                apply_exclusions(
                    queries_f32.take(varying_dims, axis=1) @ items_f32, batch
                ),
                np.abs(queries_f32) @ max_abs,
            )
            error = float32_error_bound(magnitudes, len(max_abs))
            min_scores = np.maximum(
                thresholds[batch] - query_vectors[batch] @ constants,
                _estimate_thresholds(scores, thresholds[batch], max_k) - error,
            )
            rows, columns = _indices_above_threshold(
                scores, (min_scores - error).astype(np.float32)
            )
            is_oversized = np.bincount(rows, minlength=len(queries_f32)) > min(
                4 * max_k, len(items) // _PAIR_COST
            )
            needs_fallback[batch] = is_oversized | ~(
                magnitudes < _MAX_PREFILTER_MAGNITUDE
            )
            should_rescore = ~needs_fallback[batch][rows]
            rows, columns = rows[should_rescore] + batch.start, columns[should_rescore]
            candidates.append(
                (
                    rows,
                    item_ids[columns],
                    np.einsum("ij,ij->i", query_vectors[rows], item_vectors[columns]),
                )
            )
    rows, item_ids, scores = map(np.concatenate, zip(*candidates))
    meets_threshold = scores > thresholds[rows] - _tie_tolerance(thresholds[rows])
    return [
        (rows[meets_threshold], item_ids[meets_threshold], scores[meets_threshold])
    ], np.flatnonzero(needs_fallback)


def _indices_above_threshold(
    scores: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the scores above their row's threshold. Most rows have none."""
    matching_rows = np.flatnonzero(scores.max(axis=1) > thresholds)
    rows, columns = np.divmod(
        np.flatnonzero(scores[matching_rows] > thresholds[matching_rows, None]),
        scores.shape[1],
    )
    return matching_rows[rows], columns


def float32_error_bound(magnitudes: np.ndarray, width: int) -> np.ndarray:
    """Bound the gap between a float32 score and any score it ties with, given the summed ``magnitudes`` of its terms."""
    return (
        magnitudes * (width + 8) * np.finfo(np.float32).eps
        + 2 * 10.0**-RANKING_DECIMALS
    )


def _build_exclusion_filter(
    queries: pa.Table, item_ids: np.ndarray, block: pa.Table
) -> Callable[[np.ndarray, slice], np.ndarray]:
    """Return a function that masks excluded pairs (``block`` rows with a query id) in the scores of a query slice."""
    exclusions = block.select(["query_id", "item_id"]).drop_null().sort_by("query_id")
    exclusion_query_ids = exclusions["query_id"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    rows, pair_indices = expand_ranges(
        exclusion_query_ids.searchsorted(query_ids),
        exclusion_query_ids.searchsorted(query_ids, "right"),
    )
    columns = item_ids.searchsorted(exclusions["item_id"].to_numpy()[pair_indices])

    def apply_exclusions(scores: np.ndarray, batch: slice) -> np.ndarray:
        pair_slice = slice(*rows.searchsorted([batch.start, batch.stop]))
        scores[rows[pair_slice] - batch.start, columns[pair_slice]] = -np.inf
        return scores

    return apply_exclusions


def _products(
    queries: pa.Table, items: pa.Table, block: pa.Table
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the slice, item ids and scores for each batch of queries. ``block`` rows with a query id are exclusions."""
    query_vectors = to_matrix(queries["vector"])
    item_vectors = to_matrix(items["vector"]).T
    item_ids = items["item_id"].to_numpy()
    sparse_entries = (
        _explode_sparse_entries(items) if "rare" in items.column_names else None
    )
    batch_size = max(_SCORE_BATCH_SIZE // len(items), 16)
    apply_exclusions = _build_exclusion_filter(queries, item_ids, block)
    for start in range(0, len(queries), batch_size):
        scores = query_vectors[start : start + batch_size] @ item_vectors
        if sparse_entries is not None and len(sparse_entries):
            joined = _explode_sparse_entries(queries.slice(start, batch_size)).merge(
                sparse_entries, on="key"
            )
            np.add.at(
                scores,
                (joined.row_x, joined.row_y),
                (joined.value_x * joined.value_y).to_numpy(),
            )
        batch = slice(start, start + batch_size)
        yield batch, item_ids, apply_exclusions(scores, batch)


def _explode_sparse_entries(table: pa.Table) -> pd.DataFrame:
    lists = (
        table["rare"]
        .combine_chunks()
        .cast(pa.list_(pa.struct({"key": pa.int32(), "value": pa.float64()})))
    )
    keys, values = lists.flatten().flatten()
    return pa.table(
        {"row": lists.value_parent_indices(), "key": keys, "value": values}
    ).to_pandas()
