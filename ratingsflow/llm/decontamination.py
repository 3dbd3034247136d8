"""Detect benchmark contamination in a corpus using a set-similarity join with prefix filtering.

Each sliding window of a benchmark item is a set of (shingle, offset) pairs. A passage that meets the containment
threshold must contain at least one of the window's rarest shingles (its prefix), so only prefixes are joined with the
corpus. Each match gives a candidate position, which is checked against the document bounds and verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    zip_with,
)

from ratingsflow.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    iter_chunks,
    join_on_row_key,
    packed,
    select_text_bytes,
    text_or_empty,
)
from ratingsflow.llm.ragged import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
)
from ratingsflow.llm.words import ALPHANUMERIC_TABLE, Words, mix_hash
from ratingsflow.operators.joins import join_lookup
from ratingsflow.runtime import stage

_SHINGLE_WORDS = 3
_FILTER_BITS_PER_SHINGLE = 1024
_MAX_FILTER_BITS = 1 << 27


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Find the spans of each document that match a window of an ``item_id, text`` row in ``benchmark``.

    Words are runs of ASCII letters, digits and characters of other scripts, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. A passage matches when at least
    the ``containment`` fraction of the window's shingles appear at the same offsets; the default is an exact match.

    Null and empty texts have no words in either input. Duplicate items count once. An item with a null id still flags
    matching words but is omitted from ``item_ids``.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (0-based word indices, end exclusive) and sorted ``item_ids``.
    """
    probed_docs, hits = _find_matches(docs, benchmark, window_words, containment)
    hit_words = coalesce("hit_words", array())
    return join_on_row_key(probed_docs.drop("probes"), hits).select(
        "doc_id",
        "n_words",
        size(hit_words).cast("bigint").alias("n_hit"),
        _merge_consecutive_ranges(hit_words).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Return the rows of ``docs`` that have no benchmark match, as defined by ``find_contamination``."""
    _, hits = _find_matches(docs, benchmark, window_words, containment)
    return join_on_row_key(packed(docs), stage(hits.select(*ROW_KEY)), "anti").select(
        "row.*"
    )


@dataclass(frozen=True)
class _BloomFilter:
    """Bloom filter over shingle hashes, capped at 16 MB. The subsequent join removes false positives."""

    bits: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> _BloomFilter:
        count, widths = shingles.agg(F.count("*"), collect_set("width")).first()
        num_bits = min(_FILTER_BITS_PER_SHINGLE << count.bit_length(), _MAX_FILTER_BITS)
        bit_indices = shingles.select(
            col("shingle").bitwiseAND(num_bits - 1).alias("place")
        )
        blocks = bit_indices.groupBy(shiftright("place", 6)).agg(
            expr("bit_or(shiftleft(1L, int(place % 64)))")
        )
        block_indices, block_values = blocks.toArrow().columns
        bits = np.zeros(num_bits // 64, "<i8")
        bits[block_indices.to_numpy()] = block_values.to_numpy()
        return cls(bits.view(np.uint8), sorted(widths) or [_SHINGLE_WORDS])

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and hash of each shingle that passes the filter, ordered by position."""
        hashes = words.hashes()
        bounds = words.bounds
        hits = []
        for width in self.widths:
            shingles = _hash_shingles(hashes, width)
            bit_indices = shingles & (8 * len(self.bits) - 1)
            starts = np.flatnonzero(
                self.bits[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
            )
            starts = starts[
                starts + width <= bounds[bounds.searchsorted(starts, side="right")]
            ]
            hits.append(np.array([starts, shingles[starts]]))
        starts, shingles = np.hstack(hits)
        order = starts.argsort(kind="stable")
        return starts[order], shingles[order]


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, containment: float
) -> tuple[DataFrame, ...]:
    if not 0 < containment <= 1 or window_words < 1:
        raise ValueError(
            "A window needs a word, and containment must be above 0 and at most 1."
        )
    texts = select_text_bytes(docs)
    item_windows = stage(_build_benchmark_windows(benchmark, window_words))
    prefixes = stage(
        _select_prefix_shingles(
            item_windows.select("window", "shingles").distinct(), texts, containment
        )
    )
    probed_docs = stage(
        _find_candidate_shingles(texts, _BloomFilter.of(prefixes), window_words)
    )

    probes = probed_docs.select(*ROW_KEY, "n_words", inline("probes"))
    start = col("position") - col("offset")
    length = size("window")
    candidates = (
        join_lookup(probes, prefixes, "shingle", rescan=True)
        .where((length <= col("n_words")) & start.between(0, col("n_words") - length))
        .withColumn(
            "passage", F.slice("context", start - col("context_start") + 1, length)
        )
    )
    matching_offsets = F.filter(
        sequence(lit(1), length - col("width") + 1),
        lambda i: F.slice("passage", i, col("width"))
        == F.slice("window", i, col("width")),
    )
    verified = candidates.where(
        (col("passage") == col("window")) | (size(matching_offsets) >= col("required"))
    )
    occurrences = verified.select(
        *ROW_KEY, "window", sequence(start, start + length - 1).alias("covered")
    )
    by_document = join_lookup(
        occurrences, item_windows.select("window", "item_id"), "window"
    ).groupBy(*ROW_KEY)
    return probed_docs, by_document.agg(
        sort_array(array_distinct(flatten(collect_set("covered")))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )


def _hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word shingle starting at each word. The trailing shingles wrap around to the start."""
    shingles = hashes
    for shift in range(1, width):
        shingles = mix_hash(shingles, np.roll(hashes, -shift))
    return shingles.view(np.int64)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_chunks(batches, 1 << 18):
            words = Words.of(texts, ALPHANUMERIC_TABLE)
            hashes = words.hashes()
            word_counts = np.diff(words.bounds)
            window_lengths = np.minimum(word_counts, window_words)
            for length in np.unique(window_lengths[window_lengths > 0]):
                item_indices = np.flatnonzero(window_lengths == length)
                width = min(length, _SHINGLE_WORDS)
                window_counts = word_counts[item_indices] - length + 1
                word_indices = concat_ranges(words.bounds[item_indices], window_counts)[
                    :, None
                ] + np.arange(length)
                shingles = _hash_shingles(hashes, width)[
                    word_indices[:, : length - width + 1]
                ]
                row_offsets = np.arange(len(word_indices) + 1)
                yield pa.record_batch(
                    {
                        "item_id": rows["item_id"].take(
                            np.repeat(item_indices, window_counts)
                        ),
                        "window": to_list_array(
                            words.strings(word_indices.ravel()), row_offsets * length
                        ),
                        "shingles": to_list_array(
                            shingles.ravel(), row_offsets * shingles.shape[1]
                        ),
                    }
                )

    items = benchmark.select("item_id", text_or_empty().cast("binary").alias("text"))
    return items.mapInArrow(
        extract_windows,
        f"item_id {items.dtypes[0][1]}, window array<binary>, shingles array<bigint>",
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, containment: float
) -> DataFrame:
    """Select each window's ``size - required + 1`` rarest shingles, then drop those absent from the corpus."""
    num_shingles = size("shingles")
    shingles = windows.select(
        "window",
        num_shingles.alias("size"),
        (size("window") - num_shingles + 1).alias("width"),
        ceil(F.round(num_shingles * containment, 9)).alias("required"),
        posexplode("shingles").alias("offset", "shingle"),
    )
    shingles = stage(shingles)
    bloom_filter = _BloomFilter.of(shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in iter_chunks(batches):
            _, matched_hashes = bloom_filter.matches(
                Words.of(chunk, ALPHANUMERIC_TABLE)
            )
            yield pa.record_batch(
                list(np.unique(matched_hashes, return_counts=True)),
                ["shingle", "count"],
            )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, count bigint"
    )
    frequencies = stage(
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))
    )
    by_rarity = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    return (
        join_lookup(shingles, frequencies, "shingle", "left", rescan=True)
        .withColumn("rarity", row_number().over(by_rarity))
        .where(
            (col("rarity") <= col("size") - col("required") + 1)
            & col("frequency").isNotNull()
        )
        .select("shingle", "offset", "window", "width", "required")
    )


def _find_candidate_shingles(
    texts: DataFrame, bloom_filter: _BloomFilter, window_words: int
) -> DataFrame:
    """Return each document's candidate prefix shingles, with enough context words to verify any enclosing window."""

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_chunks(batches):
            words = Words.of(chunk, ALPHANUMERIC_TABLE)
            (shingle_starts, shingles), bounds = (
                bloom_filter.matches(words),
                words.bounds,
            )
            doc_indices = bounds.searchsorted(shingle_starts, side="right") - 1
            context_starts = np.maximum(
                shingle_starts - max(window_words - _SHINGLE_WORDS, 0),
                bounds[doc_indices],
            )
            lengths = (
                np.minimum(shingle_starts + window_words, bounds[doc_indices + 1])
                - context_starts
            )
            probes = to_struct_array(
                shingle=shingles,
                position=shingle_starts - bounds[doc_indices],
                context_start=context_starts - bounds[doc_indices],
                context=to_list_array(
                    words.strings(concat_ranges(context_starts, lengths)),
                    lengths_to_offsets(lengths),
                ),
            )
            word_counts = rows.select(ROW_KEY).append_column(
                "n_words", pa.array(np.diff(bounds))
            )
            yield word_counts.append_column(
                "probes", to_list_array(probes, shingle_starts.searchsorted(bounds))
            )

    probe_fields = (
        "shingle bigint, position bigint, context_start bigint, context array<binary>"
    )
    return texts.mapInArrow(
        build_probes,
        f"{ROW_KEY_SCHEMA}, n_words bigint, probes array<struct<{probe_fields}>>",
    )


def _merge_consecutive_ranges(indices: Column) -> Column:
    """Merge sorted, distinct integers into maximal ``start, end`` ranges (end exclusive)."""
    run_starts = F.filter(indices, lambda x, i: ~get(indices, i - 1).eqNullSafe(x - 1))
    run_ends = F.filter(indices, lambda x, i: ~get(indices, i + 1).eqNullSafe(x + 1))
    return zip_with(
        run_starts,
        run_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
