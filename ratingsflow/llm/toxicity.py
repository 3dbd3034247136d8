"""Toxicity classification by compression distance.

One Zstandard dictionary is trained on toxic texts and one on non-toxic texts. Each window of a text is compressed with
both and flagged when the toxic dictionary saves enough bytes. That threshold, and the logistic regression that maps
flagged windows to a probability, are calibrated on held-out texts.

Compression is word-based: each word is encoded as two fixed-width symbols, one for its stem and one for its full form.
On raw characters, random matches between syllables would outweigh the few words that make a text toxic.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from ratingsflow.llm.corpus import iter_chunks, select_text_bytes
from ratingsflow.llm.ragged import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from ratingsflow.llm.training_sample import draw_stratified_sample, select_text_sizes
from ratingsflow.llm.words import ALPHANUMERIC_TABLE, Words, mix_hash

_WINDOW_WORDS = 16
_PASSAGE_WINDOWS = 64
_STEM_BYTES = 6
_SYMBOL_BYTES = 8
_DICTIONARY_SYMBOLS = 4_096
_NUM_FOLDS = 4

# Minimum ratio of a symbol's document frequency rate in the target class to the other class to enter a dictionary.
_MIN_CONTRAST = 12

# Factor applied to a text's weight each time one of its symbols is added to the dictionary.
_COVERED_DISCOUNT = 0.75

_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "min_match": 7,
    "window_log": 17,
    "hash_log": 16,
}

# Zstandard does not search for matches in the last bytes of its input.
_SUFFIX_PADDING = bytes(range(1, 11))

# A leading run of zeros always compresses, so a block is never stored raw, which would hide small savings.
_PREFIX_PADDING = bytes(32)


@dataclass(frozen=True)
class ToxicityModel:
    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    least_saving: int
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 10_000,
        sample_bytes: int = 10 << 20,
    ) -> ToxicityModel:
        """Fit on ``doc_id, toxic`` labels, sampling at most ``sample_rows`` texts and ``sample_bytes`` bytes.

        Null ids and labels are ignored, and a document is toxic if any of its labels is true. If either class has no
        examples, the model predicts a constant score: 1 if all examples are toxic, and otherwise 0.
        """
        doc_labels = labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("boolean")).alias("label")
        )
        sample = draw_stratified_sample(
            docs,
            select_text_sizes(docs).join(doc_labels, "doc_id"),
            sample_rows,
            sample_bytes,
        )
        is_toxic = np.array(sample.labels, bool)[sample.classes]
        if is_toxic.all() or not is_toxic.any():
            return cls(
                b"", b"", 1, np.array([np.inf if is_toxic.any() else -np.inf, 0, 0])
            )

        windows = _Windows.of(sample.texts)
        index = _InvertedIndex.of(windows)
        fold_ids = np.arange(len(is_toxic)) % _NUM_FOLDS
        text_ids = offsets_to_segment_ids(windows.bounds)
        savings = np.zeros(len(text_ids), np.int64)
        for holdout in (fold_ids == fold for fold in range(_NUM_FOLDS)):
            savings[holdout[text_ids]] = windows.savings(
                _build_compressors(*index.dictionaries(is_toxic, ~holdout)),
                holdout[text_ids],
            )
        weights = (sample.totals / np.bincount(sample.classes))[sample.classes]
        fits = {
            threshold: _fit_logistic_regression(
                _extract_features(savings >= threshold, windows.bounds),
                is_toxic,
                weights / weights.min(),
            )
            for threshold in range(1, 2 * _SYMBOL_BYTES)
        }
        best_threshold = min(fits, key=lambda threshold: fits[threshold][1])
        return cls(
            *index.dictionaries(is_toxic, np.ones_like(is_toxic)),
            best_threshold,
            fits[best_threshold][0],
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the toxicity probability ``score`` and the flagged windows as ``spans``.

        Spans are UTF-8 byte offsets, end exclusive. A null or empty text has no windows and gets the same score as any
        text with no flagged windows.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, scores, spans in self._judge(batches):
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "score": scores, "spans": spans}
                )

        schema = (
            "doc_id bigint, score double, spans array<struct<start bigint, end bigint>>"
        )
        return (
            select_text_bytes(docs).drop("text_hash").mapInArrow(score_batches, schema)
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Keep the rows that score below ``threshold``, without a shuffle."""

        @arrow_udf("double")
        def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for _, scores, _ in self._judge(
                pa.record_batch({"text": batch.fill_null(b"")}) for batch in texts
            ):
                yield pa.array(scores)

        return docs.where(score(col("text").cast("string").cast("binary")) < threshold)

    def _judge(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.Array]]:
        compressors = _build_compressors(
            self.toxic_dictionary, self.ordinary_dictionary
        )
        for rows, texts in iter_chunks(batches):
            windows = _Windows.of(texts)
            flagged = windows.savings(compressors) >= self.least_saving
            yield rows, _sigmoid(
                _extract_features(flagged, windows.bounds) @ self.coefficients
            ), windows.spans(flagged)


@dataclass(frozen=True)
class _Windows:
    """Word windows: window ``j`` covers words ``firsts[j]:stops[j]``, and text ``i`` starts at window ``bounds[i]``."""

    words: Words
    symbols: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> _Windows:
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        counts = -(-np.diff(words.bounds) // _WINDOW_WORDS)
        starts = np.repeat(words.bounds[:-1], counts) + _WINDOW_WORDS * concat_ranges(
            np.zeros_like(counts), counts
        )
        stops = np.minimum(starts + _WINDOW_WORDS, np.repeat(words.bounds[1:], counts))
        symbols = np.column_stack(
            [mix_hash(words.hashes(_STEM_BYTES), 1), words.hashes()]
        )
        return cls(words, symbols, starts, stops, lengths_to_offsets(counts))

    def savings(
        self, compressors: list[zstandard.ZstdCompressor], selection=slice(None)
    ) -> np.ndarray:
        """Return the bytes saved per window by compressing with the toxic dictionary instead of the non-toxic one."""
        compress_toxic, compress_non_toxic = (
            compressor.compress for compressor in compressors
        )
        encoded = self.symbols.tobytes()
        bytes_per_word = 2 * _SYMBOL_BYTES
        byte_ranges = zip(
            (self.firsts[selection] * bytes_per_word).tolist(),
            (self.stops[selection] * bytes_per_word).tolist(),
        )
        windows = (
            _PREFIX_PADDING + encoded[start:stop] + _SUFFIX_PADDING
            for start, stop in byte_ranges
        )
        return np.array(
            [
                len(compress_non_toxic(window)) - len(compress_toxic(window))
                for window in windows
            ],
            np.int64,
        )

    def spans(self, flagged: np.ndarray) -> pa.Array:
        flagged_idx = np.flatnonzero(flagged)
        text_starts = self.words.origins[
            self.bounds.searchsorted(flagged_idx, side="right") - 1
        ]
        start = self.words.starts[self.firsts[flagged_idx]]
        end = self.words.ends[self.stops[flagged_idx] - 1]
        return to_list_array(
            to_struct_array(start=start - text_starts, end=end - text_starts),
            flagged_idx.searchsorted(self.bounds),
        )


@dataclass(frozen=True)
class _InvertedIndex:
    """Maps symbols to the texts containing them. Symbol ``k`` has the postings ``texts[bounds[k]:bounds[k + 1]]``."""

    symbols: np.ndarray
    texts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, windows: _Windows) -> _InvertedIndex:
        (codes, symbols), stride = pd.factorize(windows.symbols.ravel()), len(
            windows.bounds
        )
        pairs = np.sort(
            codes.reshape(-1, 2) * stride + windows.words.owners()[:, None], axis=None
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return cls(
            symbols,
            pairs % stride,
            pairs.searchsorted(np.arange(len(symbols) + 1) * stride),
        )

    def dictionaries(
        self, is_toxic: np.ndarray, is_train: np.ndarray
    ) -> tuple[bytes, bytes]:
        return self._train(is_toxic & is_train, ~is_toxic & is_train), self._train(
            ~is_toxic & is_train, is_toxic & is_train
        )

    def _train(self, target_mask: np.ndarray, other_mask: np.ndarray) -> bytes:
        """Greedily select the symbols that cover the most texts of the target class, like Zstandard's own trainer.

        Unlike that trainer, skip symbols common to both classes: they save the same bytes in both and only add noise.
        """
        target_counts, other_counts = (
            segment_sums(mask[self.texts], self.bounds)
            for mask in (target_mask, other_mask)
        )
        expected_counts = (
            (other_counts + 0.5) * target_mask.sum() / max(other_mask.sum(), 1)
        )
        candidates = np.flatnonzero(
            (target_counts >= 2) & (target_counts >= _MIN_CONTRAST * expected_counts)
        )
        heap = sorted(zip(-target_counts[candidates], candidates))
        weights = target_mask.astype(float)
        selected = []
        while heap and len(selected) < _DICTIONARY_SYMBOLS:
            _, symbol = heapq.heappop(heap)
            postings = self.texts[self.bounds[symbol] : self.bounds[symbol + 1]]
            coverage = weights[postings].sum()
            if heap and coverage < -heap[0][0]:
                heapq.heappush(heap, (-coverage, symbol))
            elif coverage >= 2:
                selected.append(symbol)
                weights[postings] *= _COVERED_DISCOUNT
        return self.symbols[selected[::-1]].tobytes()


def _build_compressors(*dictionaries: bytes) -> list[zstandard.ZstdCompressor]:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content + _SUFFIX_PADDING[::-1], zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressors.append(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            )
        )
    return compressors


def _extract_features(flagged: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return per text an intercept, and the log count and square-root fraction of flags in its most flagged passage.

    Using one passage means that no amount of non-toxic text can dilute a toxic passage or accumulate false positives.
    """
    flagged_idx = np.flatnonzero(flagged)
    max_flagged = np.zeros(len(offsets) - 1)
    text_ids = offsets.searchsorted(flagged_idx, side="right") - 1
    passage_ends = np.minimum(flagged_idx + _PASSAGE_WINDOWS, offsets[text_ids + 1])
    np.maximum.at(
        max_flagged,
        text_ids,
        flagged_idx.searchsorted(passage_ends) - np.arange(len(flagged_idx)),
    )
    flagged_fraction = max_flagged / (
        np.minimum(np.diff(offsets), _PASSAGE_WINDOWS) + 1
    )
    return np.column_stack(
        [
            np.ones(len(max_flagged)),
            np.log1p(max_flagged),
            4 * np.sqrt(flagged_fraction),
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression with damped Newton steps, and return the coefficients and log loss."""
    coefficients = np.zeros(features.shape[1])
    l2_penalty = np.diag([0.01, 0.5, 0.5])
    for _ in range(40):
        predicted = _sigmoid(features @ coefficients)
        hessian = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + l2_penalty
        gradient = (
            features.T @ (weights * (predicted - labels)) + l2_penalty @ coefficients
        )
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    return coefficients, weights @ np.logaddexp(
        0, np.where(labels, -1, 1) * (features @ coefficients)
    )
