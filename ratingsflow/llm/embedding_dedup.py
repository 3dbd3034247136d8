"""Near-duplicate embedding detection using an inverted file index with product-quantised residuals (IVF-PQ).

Each distinct vector is assigned to one inverted list and probes its nearest lists. Distance table lookups prune most
members of a probed list; the threshold includes each member's quantisation error, so pruning drops no true matches.
The remaining candidates are reranked by exact cosine similarity. Each tile returns link counts and a spanning forest
rather than every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from ratingsflow.functions.batches import to_matrix
from ratingsflow.llm.clusters import merge_linked_groups
from ratingsflow.llm.quantizer import ProductQuantizer
from ratingsflow.llm.ragged import to_list_array, slices
from ratingsflow.operators.components import build_spanning_forest
from ratingsflow.operators.joins import join_skewed
from ratingsflow.operators.tiles import compare_tiles
from ratingsflow.runtime import stage

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SAMPLE_ROWS_PER_LIST = 8

# Tolerance for float32 rounding error in the quantised distances.
_DISTANCE_TOLERANCE = 2e-3


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    label: str | None = None,
    recall: float = 0.9995,
    sample_values: int = 1 << 21,
    tile_rows: int = 1_024,
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` row.

    Two vectors are linked if they have the same dimension, the same value in the ``label`` column (if given) and a
    double-precision cosine similarity of at least ``min_cosine``. There are no false positives, and ``recall`` is the
    approximate fraction of pairs found right at the threshold. The quantiser is fitted on a sample of at most
    ``sample_values`` vector elements, but every vector is indexed.

    A vector is never linked if it is null, empty or all zeros, has a null or non-finite element, or has a null label.
    Duplicate rows are linked to each other. ``component_id`` is the smallest id in the connected component, and
    ``kept`` is true when it equals the row's own id. Rows with a null id are linked as usual but never kept.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The cosine must be above 0 and at most 1.")
    vector = col("embedding")
    blocking_key = lit(0) if label is None else col(label)
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        blocking_key.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    columns = (
        col("vec_id").cast("bigint"),
        blocking_key.alias("block"),
        when(is_valid, vector).alias("vector"),
    )
    rows = embeddings.select(*columns)
    rows = rows.withColumns(
        {name: xxhash64(lit(name), "block", "vector") for name in _DIGEST_COLUMNS}
    )

    by_vector = rows.where(col("vector").isNotNull()).groupBy(
        *_DIGEST_COLUMNS, "block", "vector"
    )
    deduped = by_vector.agg(count("*").alias("copies"), F.min("vec_id").alias("leader"))
    deduped = stage(
        deduped.withColumns(
            {"node": monotonically_increasing_id(), "length": size("vector")}
        )
    )
    quantizer = _fit_quantizer(deduped, min_cosine, recall, sample_values)
    matches = stage(
        _search_index(
            stage(_build_index(deduped.drop("leader"), quantizer)),
            quantizer,
            min_cosine,
            tile_rows,
        )
    )

    edges = matches.where(col("parent").isNotNull()).select(
        col("node").alias("left"), col("parent").alias("right")
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    merged_groups = merge_linked_groups(
        deduped.select(*_DIGEST_COLUMNS, "node", "copies", "leader"), edges
    )
    groups = merged_groups.join(degrees, "node", "left")
    component_id = coalesce("leader", "vec_id")
    return join_skewed(
        stage(rows.select("vec_id", *_DIGEST_COLUMNS)), groups, _DIGEST_COLUMNS, "left"
    ).select(
        "vec_id",
        (zeroifnull("links") + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors)
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _fit_quantizer(
    vectors: DataFrame, min_cosine: float, recall: float, sample_values: int
) -> ProductQuantizer:
    """Fit the quantiser on a sample, using the largest block's dimension and up to sqrt(block size) inverted lists."""
    largest_block = (
        vectors.groupBy("block", "length")
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    if largest_block is None:
        return ProductQuantizer.fit(np.ones((1, 1)), 1, min_cosine, recall)
    sample_keys = (
        vectors.where(col("length") == largest_block.length)
        .select(*_DIGEST_COLUMNS)
        .orderBy(*_DIGEST_COLUMNS)
    )
    sample_keys = broadcast(
        sample_keys.limit(max(sample_values // largest_block.length, 1))
    )
    sample = (
        vectors.join(sample_keys, _DIGEST_COLUMNS)
        .select("digest_high", "vector")
        .toArrow()
        .sort_by("digest_high")
    )
    num_lists = min(
        math.isqrt(largest_block["count"]),
        math.ceil(len(sample) / _SAMPLE_ROWS_PER_LIST),
    )
    return ProductQuantizer.fit(
        _l2_normalize(sample["vector"]), num_lists, min_cosine, recall
    )


def _build_index(vectors: DataFrame, quantizer: ProductQuantizer) -> DataFrame:
    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in slices(len(batch), 1_024)
        ):
            lengths = batch["length"].to_numpy()
            for rows in (
                batch.filter(lengths == length) for length in np.unique(lengths)
            ):
                points = quantizer.project(_l2_normalize(rows["vector"]))
                list_ids = quantizer.nearest_lists(points)
                codes, errors = quantizer.encode(points, list_ids[:, 0])
                rows = rows.append_column(
                    "lists",
                    to_list_array(
                        list_ids.ravel(), np.arange(len(rows) + 1) * list_ids.shape[1]
                    ),
                )
                rows = rows.append_column(
                    "codes", pa.array(codes.view(np.int64).ravel())
                )
                yield rows.append_column("error", pa.array(errors))

    return vectors.mapInArrow(
        index_batches,
        f"{vectors.schema.toDDL()}, lists array<int>, codes bigint, error float",
    )


def _search_index(
    indexed: DataFrame, quantizer: ProductQuantizer, min_cosine: float, tile_rows: int
) -> DataFrame:
    common_columns = ["block", "length", "node", "digest_high", "copies", "vector"]
    members = indexed.select(
        *common_columns, "codes", "error", col("lists")[0].alias("list")
    )
    probes = indexed.select(*common_columns, explode("lists").alias("list"))
    kernel = partial(_find_similar_pairs, quantizer=quantizer, min_cosine=min_cosine)
    schema = "node bigint, parent bigint, links bigint"
    return compare_tiles(
        members, probes, ["block", "length", "list"], "node", tile_rows, kernel, schema
    )


def _find_similar_pairs(
    members: pa.Table, probes: pa.Table, quantizer: ProductQuantizer, min_cosine: float
) -> pa.Table:
    """Return the spanning forest edges and per-node link counts for the similar pairs in one tile.

    A pair is matched only when the vector with the smaller digest probes the other's list, and counts towards both.
    """
    queries = _l2_normalize(probes["vector"])
    codes = members["codes"].to_numpy().view(np.uint8).reshape(len(members), -1)
    distances = quantizer.distances(
        quantizer.project(queries), members["list"][0].as_py(), codes
    )
    max_distance = (
        math.sqrt(2 - 2 * min_cosine)
        + members["error"].to_numpy()[:, None]
        + _DISTANCE_TOLERANCE
    )
    candidates = (distances <= max_distance) & (
        members["digest_high"].to_numpy()[:, None] > probes["digest_high"].to_numpy()
    )

    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    adjacency = candidates[np.ix_(rows, columns)] & (
        _l2_normalize(members["vector"])[rows] @ queries[columns].T >= min_cosine
    )
    member_nodes = members["node"].to_numpy()[rows]
    probe_nodes = probes["node"].to_numpy()[columns]
    member_copies = members["copies"].to_numpy()[rows]
    probe_copies = probes["copies"].to_numpy()[columns]
    link_counts = np.concatenate([adjacency @ probe_copies, member_copies @ adjacency])
    degrees = pa.table(
        {"node": np.concatenate([member_nodes, probe_nodes]), "links": link_counts}
    ).filter(link_counts > 0)
    member_indices, probe_indices = np.nonzero(adjacency)
    forest = pa.table(
        build_spanning_forest(member_nodes[member_indices], probe_nodes[probe_indices]),
        ["node", "parent"],
    )
    return pa.concat_tables([forest, degrees], promote_options="default")
