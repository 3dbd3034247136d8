"""Per-task search of one batch of queries against broadcast item cells, without shuffling the queries to the items."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa

from ratingsflow.functions.batches import to_matrix, deserialize_table
from ratingsflow.operators.search.ceilings import ScoreUpperBounds
from ratingsflow.operators.search.index import Cells
from ratingsflow.operators.search.kernel import rank_top_k

MATCH_LISTS_SCHEMA = (
    "query_id bigint, metric int, item_ids array<bigint>, scores array<double>"
)

# Merge new candidates, which raises the thresholds, once they exceed this fraction of the merged results.
_MAX_UNMERGED_FRACTION = 0.2
_SURPRISE_BATCH_SIZE = 512
_PROBE_BATCH_SIZE = 8_192


class QueryBatch:
    """Queries with their excluded pairs and running top-k lists. ``match`` scores queries against a block of items."""

    def __init__(
        self,
        queries: pa.Table,
        exclusions: pa.Table,
        packed_cells: Mapping[int, bytes],
        match: Callable[..., Iterator[pa.Table]],
    ):
        self.queries = queries.drop_columns("vector").combine_chunks()
        self.packed = packed_cells
        self.match = match
        self.vectors = to_matrix(queries["vector"])
        self.wanted = queries["k"].to_numpy()
        self.floors = np.full(len(queries), -np.inf)
        self.floor_ids = np.full(len(queries), np.iinfo(np.int64).max)
        if "floor" in queries.column_names:
            self.floors = np.fmax(self.floors, queries["floor"].to_numpy())
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self.unmerged = 0
        row_lookup = pa.table(
            {
                "query_id": queries["query_id"].cast(pa.int64()),
                "row": np.arange(len(queries)),
            }
        )
        pairs = exclusions.join(
            row_lookup, "query_id", join_type="inner", use_threads=False
        ).sort_by("cell")
        self.barred = pa.table({"query_id": pairs["row"], "item_id": pairs["item_id"]})
        self.barred_cells = pairs["cell"].to_numpy()
        self.rare_lengths = queries["rare_length"].to_numpy()

    def search(self, cells: Cells, region_cells: int) -> pa.Table:
        """Return top-k lists as ``MATCH_LISTS_SCHEMA``. Queries with a ``tolerance`` skip cells with a higher z-score."""
        num_cells = len(cells.first_id)
        batch_size = cells.queries_at_once
        batches = [
            slice(start, start + batch_size)
            for start in range(0, len(self.queries), batch_size)
        ]
        home_regions = (
            np.concatenate([cells.likeliest(self.vectors[batch]) for batch in batches])
            // region_cells
        )
        for home in np.unique(home_regions):
            self._visit(
                np.flatnonzero(home_regions == home),
                home * region_cells,
                min((home + 1) * region_cells, num_cells),
            )
        self._merge()

        initial_thresholds = self.floors.copy()
        initial_threshold_ids = self.floor_ids.copy()
        with np.errstate(over="ignore", invalid="ignore"):
            upper_bounds = ScoreUpperBounds(self.vectors, self.rare_lengths, cells)
            for region, first_cell in enumerate(range(0, num_cells, region_cells)):
                region_stats = cells[first_cell : first_cell + region_cells]
                if region_stats.longest[:, -1].any():
                    # Prototypes do not cover sparse components, so use the general bounds for these regions.
                    is_candidate = region_stats.hopeful(
                        self.vectors,
                        self.rare_lengths,
                        initial_thresholds,
                        initial_threshold_ids,
                    ).T
                else:
                    is_candidate = self._hopeful(upper_bounds, region_stats, first_cell)
                is_candidate &= home_regions != region
                if "tolerance" in self.queries.column_names:
                    self._skip_unlikely(is_candidate, region_stats, initial_thresholds)
                for cell in np.flatnonzero(is_candidate.any(axis=1)):
                    self._visit(
                        np.flatnonzero(is_candidate[cell]),
                        first_cell + cell,
                        first_cell + cell + 1,
                    )
                    if self.unmerged > _MAX_UNMERGED_FRACTION * len(self.found[0][0]):
                        self._merge()
        rows, item_ids, scores = self._merge()
        offsets = rows.searchsorted(np.arange(len(self.queries) + 1))
        lists = [
            pa.ListArray.from_arrays(offsets, values) for values in (item_ids, scores)
        ]
        keys = self.queries.select(["query_id", "metric"])
        return pa.table(
            [*keys.columns, *lists], [*keys.column_names, "item_ids", "scores"]
        )

    def _hopeful(
        self, upper_bounds: ScoreUpperBounds, cells: Cells, first_cell: int
    ) -> np.ndarray:
        """Return a mask, per cell from ``first_cell`` on, of the queries whose top-k lists the cell may improve.

        Near ties are rechecked in full precision.
        """
        prototypes = [
            to_matrix(deserialize_table(self.packed[~(first_cell + cell)])["vector"])
            for cell in range(len(cells.first_id))
        ]
        bounds = upper_bounds.of(cells, prototypes)
        is_candidate = ~(bounds < (self.floors - upper_bounds.error).astype(np.float32))
        near_ties = np.flatnonzero(
            (
                is_candidate
                & (bounds <= (self.floors + upper_bounds.error).astype(np.float32))
            ).any(axis=0)
        )
        if len(near_ties):
            query_args = (
                values[near_ties]
                for values in (
                    self.vectors,
                    self.rare_lengths,
                    self.floors,
                    self.floor_ids,
                )
            )
            is_candidate[:, near_ties] &= cells.hopeful(*query_args).T
        return is_candidate

    def _skip_unlikely(
        self, is_candidate: np.ndarray, cells: Cells, thresholds: np.ndarray
    ) -> None:
        """Prune, in place, cells whose z-score exceeds a query's tolerance. Skips queries already pruned by the bounds."""
        rows = np.flatnonzero(is_candidate.any(axis=0))
        tolerances = self.queries["tolerance"].to_numpy()
        for batch in (
            rows[start : start + _SURPRISE_BATCH_SIZE]
            for start in range(0, len(rows), _SURPRISE_BATCH_SIZE)
        ):
            is_candidate[:, batch] &= (
                cells.surprises(self.vectors[batch], thresholds[batch]).T
                <= tolerances[batch]
            )

    def _visit(self, rows: np.ndarray, first_cell: int, end_cell: int) -> None:
        items = [
            deserialize_table(self.packed[cell]) for cell in range(first_cell, end_cell)
        ]
        exclusions = self.barred[
            slice(*self.barred_cells.searchsorted(np.int32([first_cell, end_cell])))
        ]
        block = pa.concat_tables([*items, exclusions], promote_options="default")
        passthrough = self.queries.select(
            [
                name
                for name in ("metric", "k", "rare")
                if name in self.queries.column_names
            ]
        )
        for batch in (
            rows[start : start + _PROBE_BATCH_SIZE]
            for start in range(0, len(rows), _PROBE_BATCH_SIZE)
        ):
            vectors = pa.FixedSizeListArray.from_arrays(
                self.vectors.take(batch, axis=0).ravel(), self.vectors.shape[1]
            )
            query_columns = dict(
                zip(passthrough.column_names, passthrough.take(batch).columns)
            )
            query_columns |= {
                "query_id": batch,
                "floor": self.floors[batch],
                "vector": vectors,
            }
            for matches in self.match(pa.table(query_columns), block):
                self.found.append(
                    tuple(
                        matches[name].to_numpy()
                        for name in ("query_id", "item_id", "score")
                    )
                )
                self.unmerged += len(matches)

    def _merge(self) -> tuple[np.ndarray, ...]:
        """Merge all candidates into one top-k list per query. A full list's k-th entry becomes its new threshold."""
        rows, item_ids, scores, ranks = rank_top_k(self.found, self.wanted)
        is_kth = ranks == self.wanted[rows]
        self.floors[rows[is_kth]], self.floor_ids[rows[is_kth]] = (
            scores[is_kth],
            item_ids[is_kth],
        )
        self.found, self.unmerged = [(rows, item_ids, scores)], 0
        return self.found[0]
