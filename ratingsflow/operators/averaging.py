"""Compute mean vectors for groups of items, such as the movies in each customer's history."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    map_from_entries,
    monotonically_increasing_id,
    size,
    struct,
    transform_values,
)

from ratingsflow.functions.batches import (
    to_list_array,
    to_matrix,
    expand_ranges,
    pack_table,
    deserialize_table,
)
from ratingsflow.functions.vectors import double_array, empty_map
from ratingsflow.operators.joins import (
    try_broadcast_packed,
    fits_broadcast,
    join_lookup,
)
from ratingsflow.runtime import partitions_for_rows, shuffle_partitions


def compute_mean_vectors(
    members: DataFrame, vectors: DataFrame, by: Sequence[str], key: str, dim: int
) -> DataFrame:
    """Return, per ``by`` group, the count of ``members`` that have a vector and their mean ``vector`` and ``rare``.

    Members must be distinct within a group and are joined to ``vectors`` on ``key``. If the vectors can be broadcast,
    in dense or sparse form, the narrow member rows are repartitioned by group first to avoid shuffling vectors; group
    size is then bounded by the broadcast table. Otherwise, partial aggregation spreads a large group across many
    tasks.
    """

    def aggregate_means(joined: DataFrame) -> DataFrame:
        mean = double_array(f"sum(vector[{index}]) / count(*)" for index in range(dim))
        return joined.groupBy(*by).agg(
            count("*").alias("members"), mean.alias("vector")
        )

    if fits_broadcast(vectors):
        matched = members.join(broadcast(vectors), key, "left_semi")
        joined = matched.repartition(
            shuffle_partitions(members.sparkSession), *by
        ).join(broadcast(vectors), key)
        means = aggregate_means(joined)
    elif (sparse_vectors := _broadcast_sparse_vectors(vectors, key)) is not None:
        means = _compute_broadcast_means(members, sparse_vectors, by, key, dim)
        if "rare" in vectors.columns:
            joined = join_lookup(
                members, vectors.select(key, "rare").where(size("rare") > 0), key
            )
    else:
        joined = join_lookup(members, vectors, key)
        means = aggregate_means(joined)
    if "rare" not in vectors.columns:
        return means
    rare_sums = (
        joined.select(*by, explode("rare"))
        .groupBy(*by, "key")
        .agg(F.sum("value").alias("value"))
        .groupBy(*by)
        .agg(map_from_entries(collect_list(struct("key", "value"))).alias("rare"))
    )
    rare_means = transform_values(
        coalesce("rare", empty_map()), lambda _, total: total / col("members")
    )
    return means.join(rare_sums.hint("merge"), list(by), "left").withColumn(
        "rare", rare_means
    )


def _broadcast_sparse_vectors(vectors: DataFrame, key: str) -> Broadcast | None:
    """Broadcast the non-zero vector components as chunks numbered in key order, or return None if too large."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = to_matrix(batch["vector"])
            rows, cols = np.nonzero(matrix)
            offsets = rows.searchsorted(np.arange(len(batch) + 1))
            arrays = {
                "places": cols.astype(np.min_scalar_type(matrix.shape[1])),
                "values": matrix[rows, cols],
            }
            list_arrays = {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in arrays.items()
            }
            yield pa.record_batch(
                {"piece": [pack_table(pa.table({"key": batch[key], **list_arrays}))]}
            )

    chunks = (
        vectors.select(key, "vector")
        .dropna(subset=key)
        .orderBy(key)
        .mapInArrow(pack_batches, "piece binary")
    )
    return try_broadcast_packed(
        chunks.withColumn("number", monotonically_increasing_id())
    )


def _compute_broadcast_means(
    members: DataFrame, sparse_vectors: Broadcast, by: Sequence[str], key: str, dim: int
) -> DataFrame:
    """Compute group means with a sort-based aggregation, carrying only the last group's totals between batches."""

    def average_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(
            deserialize_table(chunk)
            for _, chunk in sorted(sparse_vectors.value.items())
        ).combine_chunks()
        keys = table["key"].to_numpy()
        offsets = table["values"].chunk(0).offsets.to_numpy()
        indices, values = (
            table[name].chunk(0).values.to_numpy() for name in ("places", "values")
        )
        groups, counts, sums = None, np.zeros(1, np.int64), np.zeros((1, dim))

        def finalize_groups(group_slice: slice) -> pa.RecordBatch:
            means = to_list_array(sums[group_slice] / counts[group_slice, None].clip(1))
            rows = (
                groups[group_slice]
                .append_column("members", pa.array(counts[group_slice]))
                .append_column("vector", means)
            )
            return rows.filter(counts[group_slice] > 0)

        for batch in filter(len, batches):
            batch_groups = batch.select(by)
            member_keys = batch[key].to_numpy()
            group_keys = pa.Table.from_batches(
                [batch_groups[:1] if groups is None else groups[-1:], batch_groups]
            ).combine_chunks()
            codes = [
                pc.dictionary_encode(column.chunk(0), "encode").indices.to_numpy()
                for column in group_keys.columns
            ]
            is_group_start = np.diff(codes, prepend=-1).any(axis=0)
            group_ids, groups = is_group_start.cumsum()[
                1:
            ] - 1, group_keys.to_batches()[0].filter(is_group_start)
            start = keys.searchsorted(member_keys)
            end = keys.searchsorted(member_keys, "right")
            row_idx, entry_idx = expand_ranges(offsets[start], offsets[end])
            carry_count, carry_sum = counts[-1], sums[-1]
            counts = np.bincount(group_ids, end - start, len(groups)).astype(np.int64)
            sums = np.bincount(
                group_ids[row_idx] * dim + indices[entry_idx],
                values[entry_idx],
                len(groups) * dim,
            )
            sums = sums.astype(np.float64, copy=False).reshape(-1, dim)
            counts[0] += carry_count
            sums[0] += carry_sum
            yield finalize_groups(slice(0, -1))
        if groups is not None:
            yield finalize_groups(slice(-1, None))

    projected = members.select(*by, key).dropna(subset=key)
    sorted_members = projected.repartition(
        partitions_for_rows(members.sparkSession, projected.count()), *by
    ).sortWithinPartitions(*by)
    return sorted_members.mapInArrow(
        average_batches,
        f"{members.select(*by).schema.toDDL()}, members bigint, vector array<double>",
    )
