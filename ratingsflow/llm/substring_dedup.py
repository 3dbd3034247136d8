"""Exact substring deduplication, using a suffix order built by prefix-free parsing.

The corpus is parsed once into one narrow row per phrase. A phrase's span covers the bytes of all windows that start in
it. Equal windows have the same first trigger, so the suffix order is partitioned into one bucket per trigger. A bucket
with a single suffix has no duplicates, and a span that occurs twice is fully duplicated. Only the remaining distinct
spans are materialized and sorted, so the more repetitive the corpus, the less there is to sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from ratingsflow.functions.batches import rebatch_by_key
from ratingsflow.llm import prefix_free
from ratingsflow.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    iter_chunks,
    join_on_row_key,
    select_text_bytes,
)
from ratingsflow.llm.ragged import lengths_to_offsets, offsets_to_segment_ids
from ratingsflow.llm.shared_passages import find_shared_passages
from ratingsflow.operators.joins import join_skewed
from ratingsflow.runtime import (
    build_persistent,
    shuffle_partitions,
    stage,
    temporary_scratch,
)

_SPAN_BATCH_SIZE = 1_024
_WINDOW_RUN_COLUMNS = [*ROW_KEY, "first", "count"]
_WINDOW_RUN_SCHEMA = f"{ROW_KEY_SCHEMA}, first int, count int"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_rows: int = 512,
    min_shared_words: int | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere in the input.

    All occurrences are removed, including overlapping ones within a text, and matches never cross text boundaries. A
    duplicate row counts as a second occurrence. Null, empty and short texts are unchanged. A bucket with more than
    ``bucket_rows`` distinct spans is split into smaller buckets rather than sorted in one task, with the same result.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (end exclusive) and the ``kept``
    bytes. A removal may split a multi-byte character.

    A copied passage of short words can be shorter than ``min_bytes``. If ``min_shared_words`` is set, passages of at
    least that many words that also occur in another row are reported too, whether or not they are removed, as
    ``n_shared_words`` and ``shared_spans``. These are computed on the input by ``find_shared_passages``.
    """
    if min_bytes < prefix_free.MIN_WINDOW_BYTES:
        raise ValueError(
            f"A repeat must have at least {prefix_free.MIN_WINDOW_BYTES} bytes."
        )
    texts = select_text_bytes(docs)
    with temporary_scratch(texts.sparkSession):
        phrases = stage(_parse_phrases(texts, min_bytes))
        repeated_buckets = (
            phrases.groupBy("bucket")
            .agg(count("*").alias("suffixes"))
            .where(col("suffixes") > 1)
        )
        candidates = build_persistent(
            lambda: stage(
                join_skewed(
                    phrases, repeated_buckets.select("bucket"), "bucket", "semi"
                )
            )
        )
    spans = _attach_span_bytes(
        texts, _select_unresolved_spans(candidates, bucket_rows), min_bytes
    )
    rebucketed = _split_skewed_buckets(spans.where("crowded"), min_bytes, bucket_rows)
    sortable = spans.unionByName(rebucketed).where(~col("crowded"))
    unique_runs = _find_unique_by_suffix_order(sortable, min_bytes).union(
        _find_unique_by_window(rebucketed.where("crowded"), min_bytes)
    )
    markers = candidates.select(*_WINDOW_RUN_COLUMNS, lit(1).alias("sign")).unionByName(
        unique_runs.withColumn("sign", lit(-1))
    )
    # Pre-aggregate the markers so the collected list stays small for heavily duplicated rows.
    markers = markers.groupBy(*_WINDOW_RUN_COLUMNS).agg(F.sum("sign").alias("sign"))
    markers_by_row = markers.groupBy(*ROW_KEY).agg(
        flatten(collect_list(array("first", "count", "sign"))).alias("marks")
    )
    marked_texts = join_on_row_key(texts, markers_by_row)
    if min_shared_words is not None:
        marked_texts = join_on_row_key(
            marked_texts, find_shared_passages(texts, min_shared_words)
        ).fillna(0, "n_shared_words")
        marked_texts = marked_texts.withColumn(
            "shared_spans", coalesce("shared_spans", array())
        )
    return _remove_marked_spans(marked_texts.drop("text_hash"), min_bytes)


def _parse_phrases(texts: DataFrame, window_size: int) -> DataFrame:
    """Return each phrase's ``first`` byte, window ``count``, trigger offset (``lead``), trigger hash and span hash."""

    def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        slices = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, slices), np.uint64).view(
            np.int64
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_chunks(batches):
            data = b"".join(chunk)
            offsets = lengths_to_offsets([len(text) for text in chunk])
            prev_trigger = -1
            for triggers in prefix_free.find_triggers(data, window_size):
                row_idx, boundaries = offsets.searchsorted(
                    triggers, side="right"
                ) - 1, np.append(prev_trigger, triggers)
                first = np.maximum(boundaries[:-1] + 1, offsets[row_idx])
                last = np.minimum(triggers, offsets[row_idx + 1] - window_size)
                triggers, row_idx, first, last = np.array(
                    [triggers, row_idx, first, last]
                )[:, first <= last]
                prev_trigger = boundaries[-1]
                yield pa.record_batch(
                    {
                        **{name: rows[name].take(row_idx) for name in ROW_KEY},
                        "first": (first - offsets[row_idx]).astype(np.int32),
                        "count": (last - first + 1).astype(np.int32),
                        "lead": (triggers - first).astype(np.int32),
                        "bucket": hash_slices(
                            data,
                            triggers,
                            triggers + prefix_free.max_trigger_length(window_size),
                        ),
                        "content": hash_slices(data, first, last + window_size),
                    }
                )

    return texts.mapInArrow(
        parse_batches, f"{_WINDOW_RUN_SCHEMA}, lead int, bucket bigint, content bigint"
    )


def _select_unresolved_spans(candidates: DataFrame, bucket_rows: int) -> DataFrame:
    """Deduplicate spans and keep the buckets in which some span occurs only once."""
    grouped = candidates.groupBy("bucket", "content").agg(
        count("*").alias("copies"), *_first_occurrence_aggregates()
    )
    distinct = stage(grouped.drop("content"))
    is_skewed = count("*") > bucket_rows
    buckets = distinct.groupBy("bucket").agg(
        is_skewed.alias("crowded"), F.min("copies").alias("fewest")
    )
    return stage(
        join_skewed(
            distinct, buckets.where(col("fewest") == 1).drop("fewest"), "bucket"
        )
    )


def _attach_span_bytes(
    texts: DataFrame, spans: DataFrame, window_size: int
) -> DataFrame:
    fields = struct("first", "count", "lead", "bucket", "copies", "crowded")
    spans_by_row = spans.groupBy(*ROW_KEY).agg(collect_list(fields).alias("wanted"))
    with_bytes = transform(
        "wanted",
        lambda span: span.withField(
            "bytes",
            substring("text", span["first"] + 1, span["count"] + window_size - 1),
        ),
    )
    return join_on_row_key(texts, spans_by_row, "inner").select(
        *ROW_KEY, inline(with_bytes)
    )


def _split_skewed_buckets(
    spans: DataFrame, window_size: int, bucket_rows: int
) -> DataFrame:
    """Split spans by window distance from the trigger, and rebucket each segment by the bytes its windows share.

    Skewed buckets occur at the boundary of a frequent passage. After splitting, segments inside the passage are equal
    and get deduplicated, while those outside it spread across buckets. Only the boundary segment can remain skewed.
    """
    step = math.isqrt(window_size // 2)
    trigger_offset = col("lead")
    min_distance = explode(
        sequence(
            floor((trigger_offset - col("count") + 1) / step) * step,
            trigger_offset,
            lit(step),
        )
    )
    last_offset = trigger_offset - col("nearest").cast("int")
    first_offset = greatest(last_offset - step + 1, lit(0))
    num_windows = least(last_offset + 1, "count") - first_offset
    segments = spans.withColumn("nearest", min_distance).withColumns(
        {
            "bucket": xxhash64(
                "nearest", substring("bytes", last_offset + 1, window_size - step + 1)
            ),
            "bytes": substring(
                "bytes", first_offset + 1, num_windows + window_size - 1
            ),
            "first": col("first") + first_offset,
            "count": num_windows,
            "lead": trigger_offset - first_offset,
        }
    )
    distinct = segments.groupBy("bucket", "bytes").agg(
        F.sum("copies").alias("copies"), *_first_occurrence_aggregates()
    )
    # A skewed bucket has more rows than there are salts, so replicating its key per salt adds fewer rows than it holds.
    num_salts = min(shuffle_partitions(spans.sparkSession), bucket_rows)
    skewed_buckets = (
        distinct.groupBy("bucket")
        .agg((count("*") > bucket_rows).alias("crowded"))
        .where("crowded")
    )
    skewed_buckets = skewed_buckets.withColumn(
        "salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salted = distinct.withColumn("salt", pmod(F.hash("bytes"), num_salts))
    return (
        salted.join(skewed_buckets, ["bucket", "salt"], "left")
        .fillna(False, "crowded")
        .drop("salt")
    )


def _first_occurrence_aggregates() -> list[Column]:
    return [F.first(name).alias(name) for name in (*_WINDOW_RUN_COLUMNS, "lead")]


def _find_unique_by_suffix_order(spans: DataFrame, window_size: int) -> DataFrame:
    """Return the runs of unique windows, which differ from both of their neighbours in suffix order."""

    def find_unique_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, "bucket", _SPAN_BATCH_SIZE):
            is_repeated, offsets = prefix_free.find_repeated_windows(
                rows["bytes"].to_pylist(), rows["lead"].to_numpy(), window_size
            )
            span_ids = offsets_to_segment_ids(offsets)
            unique_idx = np.flatnonzero(
                ~is_repeated & (rows["copies"].to_numpy() == 1)[span_ids]
            )
            run_starts = np.flatnonzero(
                np.diff(unique_idx + span_ids[unique_idx], prepend=-2) > 1
            )
            row_idx = span_ids[unique_idx[run_starts]]
            first = (
                rows["first"].to_numpy()[row_idx]
                + unique_idx[run_starts]
                - offsets[row_idx]
            )
            runs = (
                rows.select(ROW_KEY)
                .take(row_idx)
                .append_column("first", pa.array(first, pa.int32()))
            )
            run_lengths = np.diff(run_starts, append=len(unique_idx))
            yield from runs.append_column(
                "count", pa.array(run_lengths, pa.int32())
            ).to_batches()

    return (
        spans.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_unique_runs, _WINDOW_RUN_SCHEMA)
    )


def _find_unique_by_window(spans: DataFrame, window_size: int) -> DataFrame:
    """Return the unique windows of buckets that remain skewed, grouping by window so no task gets a whole bucket."""
    windows = spans.withColumn("offset", explode(sequence(lit(0), col("count") - 1)))
    content = substring("bytes", col("offset") + 1, window_size)
    grouped = windows.groupBy("bucket", xxhash64(content)).agg(
        F.sum("copies").alias("copies"),
        F.first(col("first") + col("offset")).alias("first"),
        *(F.first(name).alias(name) for name in ROW_KEY),
    )
    return grouped.where(col("copies") == 1).select(
        *ROW_KEY, "first", lit(1).alias("count")
    )


def _remove_marked_spans(marked_texts: DataFrame, window_size: int) -> DataFrame:
    passthrough_columns = dict(marked_texts.drop("doc_id", "text", "marks").dtypes)

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_chunks(batches):
            spans = [
                (
                    _merge_duplicate_spans(markers.values.to_numpy(), window_size)
                    if markers.is_valid
                    else []
                )
                for markers in rows["marks"]
            ]
            cleaned_texts = [
                _delete_byte_ranges(text, text_spans)
                for text, text_spans in zip(chunk, spans)
            ]
            sizes = np.array([len(text) for text in chunk])
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_bytes": sizes,
                    "n_removed": sizes - [len(text) for text in cleaned_texts],
                    "spans": pa.array(spans, _SPANS_TYPE),
                    "kept": pa.array(cleaned_texts, pa.binary()),
                    **{name: rows[name] for name in passthrough_columns},
                }
            )

    spans_ddl = "spans array<struct<start bigint, end bigint>>"
    passthrough_ddl = "".join(
        f", {name} {dtype}" for name, dtype in passthrough_columns.items()
    )
    return marked_texts.mapInArrow(
        remove_spans,
        f"doc_id bigint, n_bytes bigint, n_removed bigint, {spans_ddl}, kept binary{passthrough_ddl}",
    )


def _merge_duplicate_spans(
    markers: np.ndarray, window_size: int
) -> list[tuple[int, int]]:
    """Return the maximal byte ranges covered by candidate windows (sign 1) that were not found unique (sign -1)."""
    run_starts, run_lengths, signs = markers.reshape(-1, 3).T
    boundaries, boundary_idx = np.unique(
        np.concatenate([run_starts, run_starts + run_lengths]), return_inverse=True
    )
    repeated_idx = np.flatnonzero(
        np.bincount(boundary_idx, np.concatenate([signs, -signs])).cumsum() > 0
    )
    starts = boundaries[repeated_idx]
    ends = boundaries[repeated_idx + 1] + window_size - 1
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip([*starts[:1], *starts[1:][has_gap]], [*ends[:-1][has_gap], *ends[-1:]])
    )


def _delete_byte_ranges(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
