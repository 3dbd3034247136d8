"""An index that partitions items into cells of similar vectors, with per-cell score upper bounds for pruning.

Items are sorted along a Z-order curve and split into equal-sized cells, so a large group of duplicate vectors spans
several cells in id order. Adjacent cells form a block, which is the unit loaded by one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    map_values,
    posexplode_outer,
    sequence,
    shiftleft,
    size,
    sqrt,
    stddev_pop,
    var_pop,
    xxhash64,
)

from ratingsflow import settings
from ratingsflow.functions.batches import to_list_array, to_matrix, pack_table
from ratingsflow.functions.numbers import RANKING_DECIMALS
from ratingsflow.operators.joins import try_broadcast_packed, join_lookup
from ratingsflow.operators.ordering import with_row_index
from ratingsflow.operators.search.metric import Metric
from ratingsflow.runtime import create_small_df

# Cell statistics are sent to every task, so cap the number of cells and increase the cell size beyond that.
_MAX_CELLS = 8_192
_CELLS_PER_REGION = 16
_CURVE_BITS = 40
_LENGTH_BANDS = 6
_BOUND_BATCH_SIZE = 1 << 17
_CELL_STATISTICS = ("low", "high", "mean", "variance", "longest")


@dataclass(frozen=True)
class Cells:
    """Min, max, mean and variance per cell and component. ``longest`` is the max norm per part, the sparse part last."""

    parts: list[slice]
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    longest: np.ndarray
    first_id: np.ndarray

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert to a DataFrame with one row per cell, for storage."""
        statistics = (getattr(self, name).tolist() for name in _CELL_STATISTICS)
        rows = zip(range(len(self.first_id)), self.first_id.tolist(), *statistics)
        schema = ", ".join(
            [
                "cell bigint",
                "first_id bigint",
                *(f"{name} array<double>" for name in _CELL_STATISTICS),
            ]
        )
        return create_small_df(spark, rows, schema).coalesce(1)

    @classmethod
    def from_frame(cls, df: DataFrame, metric: Metric) -> Cells:
        table = df.toArrow().sort_by("cell")

        def read_matrix(name: str) -> np.ndarray:
            width = (
                len(metric.parts) + 1 if name == "longest" else len(metric.by_component)
            )
            return np.array(table[name].to_pylist(), np.float64).reshape(
                len(table), width
            )

        return cls(
            metric.slices,
            *map(read_matrix, _CELL_STATISTICS),
            table["first_id"].to_numpy(),
        )

    def __getitem__(self, key: slice) -> Cells:
        return Cells(
            self.parts,
            *(getattr(self, name)[key] for name in _CELL_STATISTICS),
            self.first_id[key],
        )

    @property
    def varied_part(self) -> int:
        """Index of the part with the highest within-cell variance. Items equal in all other parts share a prototype."""
        return int(np.argmax([self.variance[:, part].sum() for part in self.parts]))

    def expectations(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and approximate standard deviation of each query's scores in each cell."""
        mean = queries @ self.mean.T
        variance = queries**2 @ self.variance.T
        stddev = np.sqrt(variance, out=variance).round(6, out=variance)
        return mean.round(RANKING_DECIMALS, out=mean), np.add(stddev, 1e-6, out=stddev)

    def ceilings(self, queries: np.ndarray, sparse_norms: np.ndarray) -> np.ndarray:
        """Return score upper bounds per query and cell, using the tighter of a box and a norm bound for each part."""
        rounding_error = 1e-14 * np.abs(queries) @ self._reach
        bounds = np.outer(sparse_norms, self.longest[:, -1]) + rounding_error[:, None]
        for part, (low, high, squared_norms) in zip(self.parts, self._limits):
            subvectors = queries[:, part]
            if not subvectors.any():
                continue
            box_bound = (
                np.dot(subvectors, high)
                if subvectors.min() >= 0
                else np.dot(subvectors.clip(0), high)
                + np.dot(subvectors.clip(None, 0), low)
            )
            bounds += np.minimum(
                box_bound, np.sqrt(np.dot(subvectors**2, squared_norms)), out=box_bound
            )
        return bounds

    def likeliest(self, queries: np.ndarray) -> np.ndarray:
        """Return the cell most likely to contain each query's best matches."""
        mean, stddev = self.expectations(queries)
        return (mean + stddev).argmax(axis=1)

    def hopeful(
        self,
        queries: np.ndarray,
        sparse_norms: np.ndarray,
        thresholds: np.ndarray,
        threshold_ids: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the cells that may exceed each query's threshold, or tie it with an id up to its threshold id."""
        upper_bounds = self.ceilings(queries, sparse_norms).round(RANKING_DECIMALS)
        thresholds = thresholds[:, None].round(RANKING_DECIMALS)
        return (upper_bounds > thresholds) | (
            (upper_bounds == thresholds) & (self.first_id <= threshold_ids[:, None])
        )

    def surprises(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the z-score of each query's threshold relative to its score distribution in each cell."""
        mean, stddev = self.expectations(queries)
        return (thresholds[:, None].round(RANKING_DECIMALS) - mean) / stddev

    @property
    def queries_at_once(self) -> int:
        """Number of queries to evaluate against all cells in one batch."""
        return math.ceil(_BOUND_BATCH_SIZE / max(len(self.first_id), 1))

    @cached_property
    def _reach(self) -> np.ndarray:
        return np.maximum(self.high, -self.low).max(axis=0)

    @cached_property
    def _limits(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per part, with one column per cell: the min, the max, and the squared max norm where a component is nonzero."""
        is_nonzero = (self.low != 0) | (self.high != 0)
        return [
            (
                self.low[:, part].T.copy(),
                self.high[:, part].T.copy(),
                (is_nonzero[:, part].T * max_norms**2).copy(),
            )
            for part, max_norms in zip(self.parts, self.longest.T)
        ]


@dataclass(frozen=True)
class ItemIndex:
    """A vector index whose ``items`` has ``item_id, vector, block, cell`` and optionally the sparse column ``rare``.

    A region of ``region_cells`` cells is one block, or ``region_blocks`` blocks if it is too large for one task.
    """

    items: DataFrame
    metric: Metric
    cells: Cells
    region_cells: int
    region_blocks: int

    @classmethod
    def build(
        cls, items: DataFrame, metric: Metric, bucket_by_norm: bool = False
    ) -> ItemIndex:
        """Build an index that supports any part weights but is tuned for those of ``metric``. Reads ``items`` repeatedly.

        If norms vary widely, ``bucket_by_norm`` separates high-norm vectors so that they loosen fewer cells' bounds.
        """
        items = items.select("item_id", *vector_columns(items))
        components = items.select(
            posexplode_outer("vector").alias("place", "value")
        ).groupBy("place")
        moments = components.agg(
            count("*"), avg("value"), stddev_pop("value")
        ).collect()
        num_items = moments[0][1] if moments else 1
        block_rows = tile_rows(items, metric)
        cell_rows = math.ceil(max(math.sqrt(num_items) / 2, num_items / _MAX_CELLS))
        region_cells = min(max(block_rows // cell_rows, 1), _CELLS_PER_REGION)
        region_blocks = math.ceil(cell_rows / block_rows)

        curve_key = _space_filling_curve_key(moments, metric) + (
            shiftleft(_norm_band(items), _CURVE_BITS) if bucket_by_norm else 0
        )
        keyed_df = items.withColumns({"curve": curve_key, "copy": xxhash64("vector")})
        sorted_df = with_row_index(keyed_df, ["curve", "copy", "item_id"], "position")
        block = expr(
            f"int(position div {cell_rows * region_cells} * {region_blocks} + position % {region_blocks})"
        )
        indexed_df = sorted_df.select(
            *items.columns,
            block.alias("block"),
            expr(f"int(position div {cell_rows}) AS cell"),
        )
        return cls(
            indexed_df,
            metric,
            _compute_cell_statistics(indexed_df, metric),
            region_cells,
            region_blocks,
        )

    @cached_property
    def packed_cells(self) -> Broadcast | None:
        """A broadcast of serialized tables: each cell's items under the key ``cell`` and its prototypes under ``~cell``.

        ``None`` if the tables, or a single region, are too large for one task.
        """
        varied_slice = self.cells.parts[self.cells.varied_part]

        def serialize_cell(cell: pa.Table) -> pa.Table:
            cell_id = cell["cell"][0].as_py()
            subvectors = np.delete(to_matrix(cell["vector"]), varied_slice, axis=1)
            prototypes = np.array(
                list(
                    {
                        subvector.tobytes(): subvector for subvector in subvectors
                    }.values()
                )
            )
            tables = cell.drop_columns("cell").sort_by("item_id"), pa.table(
                {"vector": to_list_array(prototypes)}
            )
            return pa.table(
                {
                    "number": np.int32([cell_id, ~cell_id]),
                    "piece": list(map(pack_table, tables)),
                }
            )

        serialized_df = (
            self.items.drop("block")
            .groupBy("cell")
            .applyInArrow(serialize_cell, "number int, piece binary")
        )
        return (
            try_broadcast_packed(serialized_df)
            if self.blocks and self.region_blocks == 1
            else None
        )

    @property
    def blocks(self) -> int:
        return (
            math.ceil(len(self.cells.first_id) / self.region_cells) * self.region_blocks
        )

    def blocks_of(self, region: Column) -> Column:
        """Explode a region into one row per block."""
        return explode(
            sequence(region * self.region_blocks, (region + 1) * self.region_blocks - 1)
        )

    def with_blocks(self, df: DataFrame) -> DataFrame:
        """Add ``block`` and ``cell``, dropping rows whose ``item_id`` is not indexed."""
        locations_df = self.items.select("item_id", "block", "cell")
        return join_lookup(df, locations_df, "item_id").select(
            *df.columns, "block", "cell"
        )

    def own_pairs(self) -> DataFrame:
        """Return the exclusion pairs that prevent each item from matching itself."""
        return self.items.selectExpr("item_id AS query_id", "item_id", "block", "cell")

    def with_home(self, queries: DataFrame) -> DataFrame:
        """Add ``home``, the region most likely to contain a query's best matches."""
        cells = self.cells
        region_cells = self.region_cells

        def find_home_regions(batch: pa.RecordBatch) -> pa.Array:
            return pa.array(
                cells.likeliest(to_matrix(batch["vector"])) // region_cells, pa.int32()
            )

        return self._annotate(queries, "home int", find_home_regions)

    def with_contenders(self, queries: DataFrame) -> DataFrame:
        """Add the candidate regions that may exceed a query's ``floor``, or tie it with an id up to ``floor_id``.

        A region's ``surprise`` is the lowest z-score of the ``floor`` threshold among its candidate cells.
        """
        cells = self.cells
        region_starts = np.arange(0, len(self.cells.first_id), self.region_cells)

        def find_candidate_regions(batch: pa.RecordBatch) -> pa.Array:
            vectors = to_matrix(batch["vector"])
            thresholds = batch["floor"].to_numpy()
            is_candidate = cells.hopeful(
                vectors,
                batch["rare_length"].to_numpy(),
                thresholds,
                batch["floor_id"].to_numpy(),
            )
            z_scores = np.minimum.reduceat(
                np.where(is_candidate, cells.surprises(vectors, thresholds), np.inf),
                region_starts,
                axis=1,
            )
            rows, regions = np.nonzero(z_scores < np.inf)
            fields = [regions.astype(np.int32), z_scores[rows, regions]]
            candidates = pa.StructArray.from_arrays(fields, ["region", "surprise"])
            return pa.ListArray.from_arrays(
                rows.searchsorted(np.arange(len(batch) + 1)), candidates
            )

        with_norm_df = queries.withColumn("rare_length", rare_length(queries))
        return self._annotate(
            with_norm_df,
            "contenders array<struct<region: int, surprise: double>>",
            find_candidate_regions,
        )

    def with_surprise(self, matches: DataFrame) -> DataFrame:
        """Add ``surprise``, the z-score of a query's ``floor`` in the ``cell`` that contains the match."""
        cells = self.cells

        def compute_z_scores(batch: pa.RecordBatch) -> pa.Array:
            z_scores = cells.surprises(
                to_matrix(batch["vector"]), batch["floor"].to_numpy()
            )
            return pa.array(z_scores[np.arange(len(batch)), batch["cell"].to_numpy()])

        return self._annotate(matches, "surprise double", compute_z_scores)

    def _annotate(
        self,
        queries: DataFrame,
        field_ddl: str,
        compute: Callable[[pa.RecordBatch], pa.Array],
    ) -> DataFrame:
        batch_size = self.cells.queries_at_once

        def add_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in (
                batch.slice(start, batch_size)
                for batch in batches
                for start in range(0, len(batch), batch_size)
            ):
                yield rows.append_column(field_ddl.split()[0], compute(rows))

        return queries.where(lit(self.blocks > 0)).mapInArrow(
            add_column, f"{queries.schema.toDDL()}, {field_ddl}"
        )


def vector_columns(df: DataFrame) -> list[str]:
    return ["vector", *(["rare"] if "rare" in df.columns else [])]


def tile_rows(df: DataFrame, metric: Metric) -> int:
    """Return the maximum number of item or query vectors that one task may hold."""
    return max(
        1, settings.TILE_VALUES.of(df.sparkSession) // max(len(metric.by_component), 16)
    )


def _space_filling_curve_key(moments: list[Row], metric: Metric) -> Column:
    """Build a Z-order key with two bits per component: above the mean, and over one standard deviation from it.

    The bits with the most influence on scores are the most significant.
    """
    predicates = []
    for dim, _, mean, stddev in moments:
        part = metric.by_component[dim]
        rounded_mean = float(f"{mean:.6g}")
        rounded_stddev = float(f"{stddev:.6g}")
        importance = abs(part.weight) * part.emphasis * rounded_stddev
        predicates.append((importance, f"vector[{dim}] > {rounded_mean!r}D"))
        predicates.append(
            (
                importance / 3,
                f"abs(vector[{dim}] - {rounded_mean!r}D) > {rounded_stddev!r}D",
            )
        )
    top_predicates = sorted(predicates)[-_CURVE_BITS:]
    return expr(
        " | ".join(
            f"if({predicate}, {1 << bit}L, 0L)"
            for bit, (_, predicate) in enumerate(top_predicates)
        )
        or "0L"
    )


def _length(values: Column) -> Column:
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def _norm_band(items: DataFrame) -> Column:
    """Bucket vectors by norm. Band 0 has the largest norms; each later band is as large as all earlier ones combined."""
    norm = _length(col("vector"))
    probabilities = [1 - 0.5**band for band in range(1, _LENGTH_BANDS + 1)]
    quantiles = items.select(norm.alias("length")).approxQuantile(
        "length", probabilities, 0.001
    )
    return size(
        F.filter(lit(quantiles).cast("array<double>"), lambda quantile: quantile > norm)
    ).cast("bigint")


def rare_length(df: DataFrame) -> Column:
    return _length(map_values("rare")) if "rare" in df.columns else lit(0.0)


def _compute_cell_statistics(items: DataFrame, metric: Metric) -> Cells:
    """Compute per-cell statistics in one aggregation, appending the norm of each part as an extra component."""
    width = len(metric.by_component)
    parts = metric.slices
    norms = [
        _length(F.slice("vector", part.start + 1, part.stop - part.start))
        for part in parts
    ]
    extended_vector = concat(
        col("vector").cast("array<double>"), array(*norms, rare_length(items))
    )
    table = (
        items.select(
            "cell", "item_id", posexplode_outer(extended_vector).alias("place", "value")
        )
        .groupBy("cell", "place")
        .agg(
            F.min("value"),
            F.max("value"),
            avg("value"),
            var_pop("value"),
            F.min("item_id"),
        )
        .toArrow()
        .sort_by([("cell", "ascending"), ("place", "ascending")])
    )
    *statistics, first_id = (
        column.to_numpy().reshape(-1, width + len(parts) + 1)
        for column in table.columns[2:]
    )
    return Cells(
        parts,
        *(values[:, :width] for values in statistics),
        statistics[1][:, width:],
        first_id[:, 0],
    )
