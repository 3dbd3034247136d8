"""Helpers for passing documents to Python tasks and joining the results back to the source rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from ratingsflow.runtime import repartition_if_small

# Ids may be null or duplicated, so rows use a composite key of the id and a hash of the text.
ROW_KEY = ["doc_id", "text_hash"]
ROW_KEY_SCHEMA = "doc_id bigint, text_hash bigint"

_CHUNK_BYTES = 1 << 20


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def row_key_columns(*extra_key_cols: str) -> list[Column]:
    """Return the row key columns. ``extra_key_cols`` names other columns that affect the result and must be hashed."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty(), *extra_key_cols).alias("text_hash"),
    ]


def select_text_bytes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the row key, ``text`` as UTF-8 bytes and ``extra_cols``, repartitioning small inputs for parallelism."""
    doc_id, text_hash = row_key_columns()
    # A redundant cast leaves an alias in only some branches of the query plan, which prevents shuffle reuse.
    doc_id = col("doc_id") if ("doc_id", "bigint") in docs.dtypes else doc_id
    return repartition_if_small(
        docs.select(
            doc_id, text_hash, text_or_empty().cast("binary").alias("text"), *extra_cols
        )
    )


def packed(docs: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Select the row key and nest all input columns in a ``row`` struct to avoid collisions with internal columns."""
    return docs.select(*row_key_columns(*extra_key_cols), struct("*").alias("row"))


def join_on_row_key(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on the row key, using null-safe equality for ``doc_id``."""
    right = right.withColumnsRenamed({"doc_id": "right_id", "text_hash": "right_hash"})
    join_condition = col("doc_id").eqNullSafe(col("right_id")) & (
        col("text_hash") == col("right_hash")
    )
    return left.join(right, join_condition, how).drop("right_id", "right_hash")


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = _CHUNK_BYTES,
    column: str = "text",
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield rows and their texts in chunks of about ``chunk_bytes`` bytes to bound a task's memory usage."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        if len(end_offsets):
            chunk_ids = (
                end_offsets
                * (end_offsets[-1] // chunk_bytes + 1)
                // (end_offsets[-1] + 1)
            )
            _, starts, counts = np.unique(
                chunk_ids, return_index=True, return_counts=True
            )
            for start, count in zip(starts, counts):
                chunk = batch.slice(start, count)
                yield chunk, chunk[column].to_pylist()
