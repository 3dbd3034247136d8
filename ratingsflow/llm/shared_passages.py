"""Find passages that appear word for word in multiple documents, regardless of their length in bytes.

Each sliding window is bucketed by its minimizer (the shorter word n-gram with the smallest hash), so equal windows
share a bucket. Consecutive windows with the same minimizer form a span. A bucket from a single document has no shared
windows, and a span found in two documents is fully shared. Only the remaining distinct spans are compared per window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    first,
    monotonically_increasing_id,
    struct,
)

from ratingsflow.llm.corpus import ROW_KEY, ROW_KEY_SCHEMA, iter_chunks, join_on_row_key
from ratingsflow.llm.ragged import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from ratingsflow.llm.words import NON_SPACE_TABLE, Words, mix_hash
from ratingsflow.operators.joins import join_skewed
from ratingsflow.runtime import build_persistent, stage, temporary_scratch

_SPAN_COLUMNS = [*ROW_KEY, "first", "count"]
# The rolling hash base is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0xD1342543DE82EF95


def find_shared_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Find the words covered by a sequence of ``min_words`` words that also occurs in another row.

    ``texts`` is the output of ``corpus.select_text_bytes``. Words are split on whitespace and compared with A-Z
    lowercased. Returns one row per row key with shared words: ``n_shared_words``, and their maximal runs as
    ``shared_spans`` (byte offsets, end exclusive).
    """
    if min_words < 1:
        raise ValueError("A shared passage must have at least one word.")
    with temporary_scratch(texts.sparkSession):
        spans = stage(
            _split_into_spans(
                texts.withColumn("owner", monotonically_increasing_id()), min_words
            )
        )
        shared_buckets = (
            spans.groupBy("bucket")
            .agg(*_doc_range_aggregates())
            .where(~_is_single_document())
        )
        candidates = build_persistent(
            lambda: stage(
                join_skewed(spans, shared_buckets.select("bucket"), "bucket", "semi")
            )
        )
    unshared_windows = _find_unshared_windows(
        texts, _select_unresolved_spans(candidates), min_words
    )
    markers = candidates.select(*ROW_KEY, struct("first", "count").alias("stretch"))
    markers = markers.unionByName(unshared_windows, allowMissingColumns=True).groupBy(
        *ROW_KEY
    )
    # collect_set deduplicates the spans, so the array stays small for heavily duplicated rows.
    markers_by_row = markers.agg(
        collect_set("stretch").alias("stretches"),
        collect_list("first").alias("cleared"),
    )
    return _merge_into_passages(
        join_on_row_key(texts, markers_by_row, "inner"), min_words
    ).dropDuplicates(ROW_KEY)


def _split_into_spans(texts: DataFrame, window_size: int) -> DataFrame:
    """Return one row per span: its ``first`` word, window ``count``, minimizer hash and content hash."""
    minimizer_words = window_size // 3 + 1

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_chunks(batches):
            words = Words.of(chunk, NON_SPACE_TABLE)
            hashes, offsets = words.hashes(), words.bounds
            starts = concat_ranges(
                offsets[:-1], (np.diff(offsets) - window_size + 1).clip(0)
            )
            minimizers = _rolling_min(
                _rolling_hashes(hashes, minimizer_words),
                window_size - minimizer_words + 1,
            )[starts].view(np.int64)
            text_ids = words.owners()[starts]
            span_starts = np.flatnonzero(
                np.diff(text_ids, prepend=-1) | np.diff(minimizers, prepend=0)
            )
            row_idx, span_offsets = text_ids[span_starts], np.append(
                span_starts, len(starts)
            )
            yield pa.record_batch(
                {
                    **{name: rows[name].take(row_idx) for name in (*ROW_KEY, "owner")},
                    "first": (starts[span_starts] - offsets[row_idx]).astype(np.int32),
                    "count": np.diff(span_offsets).astype(np.int32),
                    "bucket": minimizers[span_starts],
                    "content": segment_sums(
                        mix_hash(_rolling_hashes(hashes, window_size)[starts], 0),
                        span_offsets,
                        np.uint64,
                    ).view(np.int64),
                }
            )

    schema = f"{ROW_KEY_SCHEMA}, owner bigint, first int, count int, bucket bigint, content bigint"
    return texts.mapInArrow(split_batches, schema)


def _doc_range_aggregates() -> list[Column]:
    return [F.min("owner").alias("lowest"), F.max("owner").alias("highest")]


def _is_single_document() -> Column:
    return col("lowest") == col("highest")


def _select_unresolved_spans(candidates: DataFrame) -> DataFrame:
    """Deduplicate spans and keep the buckets in which some span occurs in only one document."""
    grouped = candidates.groupBy("bucket", "content").agg(
        *_doc_range_aggregates(), *(first(name).alias(name) for name in _SPAN_COLUMNS)
    )
    distinct = stage(grouped.drop("content"))
    return stage(
        join_skewed(
            distinct,
            distinct.where(_is_single_document()).select("bucket").distinct(),
            "bucket",
            "semi",
        )
    )


def _find_unshared_windows(
    texts: DataFrame, spans: DataFrame, window_size: int
) -> DataFrame:
    """Return one occurrence of each window in ``spans`` that occurs in only one document."""

    def explode_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_chunks(batches):
            words, flat_spans = (
                Words.of(chunk, NON_SPACE_TABLE),
                rows["stretches"].flatten(),
            )
            starts = _window_starts(rows["stretches"], words)
            row_idx, span_idx = words.owners()[starts], offsets_to_segment_ids(
                lengths_to_offsets(flat_spans.field("count"))
            )
            yield pa.record_batch(
                {
                    **{name: rows[name].take(row_idx) for name in ROW_KEY},
                    **{
                        name: flat_spans.field(name).take(span_idx)
                        for name in ("lowest", "highest")
                    },
                    "first": (starts - words.bounds[row_idx]).astype(np.int32),
                    "content": _rolling_hashes(words.hashes(), window_size)[
                        starts
                    ].view(np.int64),
                }
            )

    fields = struct("first", "count", "lowest", "highest")
    spans_by_row = spans.groupBy(*ROW_KEY).agg(collect_list(fields).alias("stretches"))
    schema = (
        f"{ROW_KEY_SCHEMA}, lowest bigint, highest bigint, first int, content bigint"
    )
    windows = join_on_row_key(texts, spans_by_row, "inner").mapInArrow(
        explode_windows, schema
    )
    grouped = windows.groupBy("content").agg(
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        *(first(name).alias(name) for name in (*ROW_KEY, "first")),
    )
    return grouped.where(_is_single_document()).select(*ROW_KEY, "first")


def _merge_into_passages(marked_texts: DataFrame, window_size: int) -> DataFrame:
    """Merge the candidate windows in ``stretches``, excluding any that equal an unshared window in ``cleared``."""

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_chunks(batches):
            words = Words.of(chunk, NON_SPACE_TABLE)
            unshared_starts = rows["cleared"]
            hashes = _rolling_hashes(words.hashes(), window_size)
            candidate_starts = _window_starts(rows["stretches"], words)
            unshared_hashes = hashes[
                np.repeat(words.bounds[:-1], unshared_starts.value_lengths())
                + unshared_starts.flatten().to_numpy()
            ]
            shared_starts = np.sort(
                candidate_starts[
                    ~pd.Series(hashes[candidate_starts]).isin(unshared_hashes)
                ]
            )
            # Adding the text index leaves a gap between texts, so passages never merge across a text boundary.
            run_starts = np.flatnonzero(
                np.diff(
                    shared_starts + words.owners()[shared_starts],
                    prepend=-window_size - 1,
                )
                > window_size
            )
            first_words = shared_starts[run_starts]
            last_words = (
                np.maximum.reduceat(shared_starts, run_starts) + window_size - 1
            )
            offsets = first_words.searchsorted(words.bounds)
            text_starts = words.origins[offsets_to_segment_ids(offsets)]
            spans = to_struct_array(
                start=words.starts[first_words] - text_starts,
                end=words.ends[last_words] - text_starts,
            )
            yield pa.record_batch(
                {
                    **{name: rows[name] for name in ROW_KEY},
                    "n_shared_words": segment_sums(
                        last_words - first_words + 1, offsets, np.int64
                    ),
                    "shared_spans": to_list_array(spans, offsets),
                }
            )

    spans_ddl = "shared_spans array<struct<start bigint, end bigint>>"
    return marked_texts.mapInArrow(
        merge_batches, f"{ROW_KEY_SCHEMA}, n_shared_words bigint, {spans_ddl}"
    )


def _window_starts(spans: pa.ListArray, words: Words) -> np.ndarray:
    """Return the chunk-level index of the first word of every window in each text's spans."""
    flat_spans = spans.flatten()
    text_starts = np.repeat(words.bounds[:-1], spans.value_lengths())
    return concat_ranges(
        text_starts + flat_spans.field("first").to_numpy(),
        flat_spans.field("count").to_numpy(),
    )


def _rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window of ``window_size`` values."""
    powers, inverses = (
        np.full(len(hashes), pow(_HASH_BASE, exponent, 1 << 64), np.uint64).cumprod()
        for exponent in (1, -1)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    window_sums = prefix_sums[window_size:] - prefix_sums[:-window_size]
    return window_sums * inverses[: len(window_sums)]


def _rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
