"""Near-duplicate detection with SimHash (Charikar, 2002), using exact tiled comparison of fingerprints.

Each tile holds fingerprints with the same popcount. The Hamming distance between two fingerprints is at least the
difference of their popcounts, so tiles further apart than the radius are skipped; the rest are compared with XOR and
popcount. To avoid quadratic growth in the corpus size, tiles are built within shards, which are assigned so that every
pair within the radius shares at least one shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from ratingsflow.llm.clusters import merge_linked_groups
from ratingsflow.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    iter_chunks,
    join_on_row_key,
    packed,
    select_text_bytes,
)
from ratingsflow.operators.components import build_spanning_forest
from ratingsflow.operators.joins import join_skewed
from ratingsflow.operators.tiles import compare_tiles
from ratingsflow.runtime import stage

_FINGERPRINT_BITS = 64
_SEED = 42
_SHARD_ROWS = 4096
_TILE_ROWS = 1024

# The largest batch whose per-bit counts cannot overflow a 16-bit counter.
_SHINGLE_BATCH_SIZE = 65_535


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the row key and 64-bit SimHash ``fingerprint`` of every row.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 of more than half
    the shingles. A text shorter than a shingle counts as one shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_chunks(batches):
            fingerprints = np.frombuffer(
                b"".join(_compute_simhash(text, shingle_words) for text in texts),
                np.int64,
            )
            yield rows.select(ROW_KEY).append_column(
                "fingerprint", pa.array(fingerprints)
            )

    return select_text_bytes(docs).mapInArrow(
        fingerprint_batches, f"{ROW_KEY_SCHEMA}, fingerprint bigint"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    hash_fn = xxhash.xxh64_intdigest
    while hashes := [
        hash_fn(shingle, _SEED) for shingle in islice(shingles, _SHINGLE_BATCH_SIZE)
    ]:
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` per row, linking fingerprints within Hamming distance ``radius``.

    ``component_id`` is the smallest id in the connected component, and is null only if all of its ids are null. Texts
    with no words form one group. Rows that share an id are linked only by their texts.
    """
    groups = _cluster_fingerprints(docs, shingle_words, radius)
    return groups.select(
        "doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, even if that row has exact duplicates."""
    is_representative = col("doc_id").eqNullSafe(col("leader.doc_id")) & (
        col("text_hash") == col("leader.text_hash")
    )
    representatives = stage(
        _cluster_fingerprints(docs, shingle_words, radius)
        .where(is_representative)
        .groupBy(*ROW_KEY)
        .count()
    )
    unique_rows = join_on_row_key(
        packed(docs), representatives.where(col("count") == 1), "semi"
    )
    deduplicated_rows = join_on_row_key(
        packed(docs), representatives.where(col("count") > 1), "semi"
    ).dropDuplicates(ROW_KEY)
    return unique_rows.unionByName(deduplicated_rows).select("row.*")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Assign each row to a cluster. Exact duplicates share a fingerprint, so they are compared only once."""
    fingerprints = stage(
        compute_fingerprints(docs, shingle_words).withColumnRenamed(
            "fingerprint", "node"
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("unnumbered"), *ROW_KEY)
    groups = stage(fingerprints.groupBy("node").agg(F.min(sort_key).alias("leader")))
    return join_skewed(
        fingerprints,
        merge_linked_groups(groups, find_hamming_links(groups.select("node"), radius)),
        "node",
    )


def find_hamming_links(
    nodes: DataFrame,
    radius: int,
    shard_rows: int = _SHARD_ROWS,
    tile_rows: int = _TILE_ROWS,
) -> DataFrame:
    """Return ``left, right`` edges with the same components as all pairs of distinct fingerprints within ``radius``."""
    if not 0 <= radius < _FINGERPRINT_BITS // 4:
        raise ValueError(
            f"The radius must be from 0 to {_FINGERPRINT_BITS // 4 - 1} bits."
        )
    num_shards = max(1, math.ceil(nodes.count() / shard_rows))
    shard_ids = [
        pmod(xxhash64(col("node").bitwiseAND(mask)), num_shards)
        for mask in build_blocking_masks(radius, num_shards)
    ]
    sharded = nodes.select(
        "node", posexplode(array(*shard_ids)).alias("route", "shard")
    )
    popcount = bit_count("node")
    tiles = sharded.withColumn("ones", popcount)
    probes = sharded.withColumn("ones", explode(sequence(popcount - radius, popcount)))
    blocking_keys = ["route", "shard", "ones"]
    kernel = partial(_compare_fingerprints, radius=radius)
    return compare_tiles(
        tiles,
        probes,
        blocking_keys,
        "node",
        tile_rows,
        kernel,
        "left bigint, right bigint",
    )


def build_blocking_masks(radius: int, num_shards: int) -> list[int]:
    """Build bit masks such that at least one excludes any ``radius`` bits, each wide enough to balance the shards."""
    num_blocks = radius + 1
    while (num_blocks - radius) * (_FINGERPRINT_BITS // num_blocks) < math.log2(
        num_shards
    ) and num_blocks < radius + 4:
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_masks, num_blocks - radius)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _compare_fingerprints(tile: pa.Table, probes: pa.Table, radius: int) -> pa.Table:
    left = tile["node"].to_numpy()
    right = probes["node"].to_numpy()
    within_radius = np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
    left_idx, right_idx = np.divmod(np.flatnonzero(within_radius), len(right))
    return pa.table(
        build_spanning_forest(left[left_idx], right[right_idx]), ["left", "right"]
    )
