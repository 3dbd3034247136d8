"""Pairwise comparison of rows that share a blocking key, in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ratingsflow.functions.batches import empty_table
from ratingsflow.operators.joins import join_lookup
from ratingsflow.runtime import stage

Kernel = Callable[[pa.Table, pa.Table], pa.Table]


def compare_tiles(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    id_column: str,
    rows_per_tile: int,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Run ``kernel`` so that each pair of left and right rows with equal ``join_keys`` is compared exactly once.

    A key with more than ``rows_per_tile`` rows on either side is split into a grid of tiles by hashing ``id_column``,
    which spreads skewed keys across the cluster. Both inputs are scanned twice and should be cheap to read.
    """
    tagged_keys = left.select(*join_keys, lit(True).alias("is_left")).union(
        right.select(*join_keys, lit(False))
    )
    tile_counts = tagged_keys.groupBy(*join_keys).agg(
        ceil(count_if("is_left") / rows_per_tile).alias("left_tiles"),
        ceil(count_if(~col("is_left")) / rows_per_tile).alias("right_tiles"),
    )
    tile_counts = stage(
        tile_counts.where((col("left_tiles") > 0) & (col("right_tiles") > 0))
    )
    empty_result = empty_table(schema)

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            join_lookup(df, tile_counts, join_keys, rescan=True)
            .select(
                *(col(name).alias(name) for name in df.columns),
                pmod(xxhash64(id_column), col(f"{side}_tiles")).alias(f"{side}_tile"),
                explode(sequence(lit(0), col(f"{other_side}_tiles") - 1)).alias(
                    f"{other_side}_tile"
                ),
            )
            .groupBy(*join_keys, "left_tile", "right_tile")
        )

    def compare(left_tile: pa.Table, right_tile: pa.Table) -> pa.Table:
        return (
            kernel(left_tile, right_tile)
            if len(left_tile) and len(right_tile)
            else empty_result
        )

    return (
        group_by_tile(left, "left", "right")
        .cogroup(group_by_tile(right, "right", "left"))
        .applyInArrow(compare, schema)
    )
