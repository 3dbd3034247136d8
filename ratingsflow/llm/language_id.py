"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, byte trigrams and an entry in a learned lexicon. Learned transition weights
between adjacent words allow a text to switch language when there is enough evidence. Only document-level labels are
available, so training sequences are synthesised by concatenating spans of words from different texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from ratingsflow.llm.corpus import iter_chunks, select_text_bytes, text_or_empty
from ratingsflow.llm.optimizer import Adam
from ratingsflow.llm.ragged import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sliding_integers,
    segment_sums,
)
from ratingsflow.llm.training_sample import draw_stratified_sample, select_text_sizes
from ratingsflow.llm.words import LETTERS_TABLE, LOW_BYTE_MASKS, Words, mix_hash

UNDETERMINED = "und"

_NUM_HASHED_FEATURES = 1 << 16
_AFFIX_LENGTHS = (1, 2, 3, 4)
_SEQUENCE_WORDS = 48
_BATCH_SEQUENCES = 96
_LEARNING_RATE = 0.05
_REGULARIZATION = 0.02

# Budget for each chunk during tagging: bytes of text times the number of languages.
_CHUNK_BUDGET = 12 << 20

_TAGGED_SCHEMA = "doc_id bigint, lang string, score double, segments array<struct<lang string, start bigint, end bigint>>"


@dataclass(frozen=True)
class LanguageTagger:
    languages: list[str]
    lexicon: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_rows: int = 20_000,
        sample_bytes: int = 4 << 20,
        steps: int = 150,
    ) -> LanguageTagger:
        """Train on ``text`` and non-null ``lang``, sampling up to ``sample_rows`` texts and ``sample_bytes`` bytes."""
        labelled = select_text_sizes(docs, col("lang").cast("string").alias("label"))
        sample = draw_stratified_sample(docs, labelled, sample_rows, sample_bytes)
        words, forms, form_ids = _extract_alphabetic_words(sample.texts)
        classes, word_labels = np.unique(
            sample.classes[words.owners()], return_inverse=True
        )
        lexicon = pd.Index(
            np.unique(forms.hashes()[np.bincount(form_ids, minlength=len(forms)) > 1])
        )
        weights = np.zeros(
            (_NUM_HASHED_FEATURES + len(lexicon) + 1, len(classes)), np.float32
        )
        transitions = np.zeros((len(classes), len(classes)), np.float32)
        tagger = cls(
            [sample.labels[class_id] for class_id in classes],
            lexicon,
            weights,
            transitions,
        )
        if len(classes) > 1:
            tagger._train(tagger._features(forms), form_ids, word_labels, steps)
        return tagger

    def tag(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``score`` and ``segments`` for each row.

        ``lang`` is the language with the highest mean word posterior, with ties broken by sort order, and ``score`` is
        that mean. A segment is a run of words in one language, given as UTF-8 byte offsets (end exclusive). Texts with
        no letters are tagged ``und`` with score 0, as are all texts if the model was fitted without training data.
        """

        def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            language_names = pa.array([*self.languages, UNDETERMINED])
            for rows, texts in iter_chunks(
                batches, _CHUNK_BUDGET // max(len(self.languages), 4)
            ):
                words, posteriors = self.posteriors(texts)
                word_counts = np.diff(words.bounds)
                scores = (
                    segment_sums(posteriors, words.bounds)
                    / np.maximum(word_counts, 1)[:, None]
                )
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "lang": language_names.take(
                            np.where(
                                word_counts > 0,
                                scores.argmax(axis=1),
                                len(self.languages),
                            )
                        ),
                        "score": scores.max(axis=1).clip(0, 1),
                        "segments": _build_segments(
                            words, posteriors.argmax(axis=1), language_names
                        ),
                    }
                )

        utf8_docs = docs.select(
            "doc_id", make_valid_utf8(text_or_empty()).alias("text")
        )
        return (
            select_text_bytes(utf8_docs)
            .drop("text_hash")
            .mapInArrow(tag_batches, _TAGGED_SCHEMA)
        )

    def posteriors(self, texts: list[bytes]) -> tuple[Words, np.ndarray]:
        """Return the words that contain a letter and each word's language posteriors given its full text."""
        words, forms, form_ids = _extract_alphabetic_words(texts)
        if not self.languages:
            return words, np.zeros((len(words), 1))
        emissions = self._odds(*self._features(forms)).take(form_ids, axis=0)
        return (
            words,
            forward_backward(emissions, words.bounds, np.exp(self.transitions))[1],
        )

    def _features(self, forms: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened feature ids (row indices into ``weights``) and the offsets of each word form's ids."""
        byte_windows = sliding_integers(forms.data, "<u8")
        form_lengths = forms.ends - forms.starts
        word_features = [
            _NUM_HASHED_FEATURES + 1 + self.lexicon.get_indexer(forms.hashes())
        ]
        for length in _AFFIX_LENGTHS:
            affix_lengths = np.minimum(form_lengths, length)
            word_features.append(
                _hash_features(
                    byte_windows[forms.starts] & LOW_BYTE_MASKS[affix_lengths], length
                )
            )
            word_features.append(
                _hash_features(
                    byte_windows[forms.ends - affix_lengths]
                    & LOW_BYTE_MASKS[affix_lengths],
                    -length,
                )
            )
        trigram_counts = np.maximum(form_lengths - 2, 0)
        offsets = lengths_to_offsets(trigram_counts + len(word_features))
        feature_ids = np.empty(offsets[-1], np.int64)
        feature_ids[offsets[:-1, None] + np.arange(len(word_features))] = (
            np.column_stack(word_features)
        )
        trigrams = (
            byte_windows[concat_ranges(forms.starts, trigram_counts)]
            & LOW_BYTE_MASKS[3]
        )
        feature_ids[
            concat_ranges(offsets[:-1] + len(word_features), trigram_counts)
        ] = _hash_features(trigrams, 0)
        return feature_ids, offsets

    def _odds(self, feature_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        scores = segment_sums(
            self.weights.take(feature_ids, axis=0), offsets, np.float32
        )
        return np.exp((scores - scores.max(axis=1, keepdims=True)).clip(-25, 0))

    def _train(
        self,
        features: tuple[np.ndarray, np.ndarray],
        form_ids: np.ndarray,
        labels: np.ndarray,
        steps: int,
    ) -> None:
        """Maximise the conditional likelihood. The loss gradient is the expected minus the observed feature counts."""
        (all_feature_ids, all_offsets), rng = features, np.random.default_rng(0)
        emission_optimizer = Adam(self.weights, damping=0.3)
        transition_optimizer = Adam(self.transitions)
        sequence_offsets = np.arange(_BATCH_SEQUENCES + 1) * _SEQUENCE_WORDS
        non_initial = np.setdiff1d(np.arange(sequence_offsets[-1]), sequence_offsets)
        for step in range(steps):
            batch = _sample_mixed_sequences(labels, rng)
            counts = np.diff(all_offsets)[form_ids[batch]]
            feature_ids, offsets = all_feature_ids[
                concat_ranges(all_offsets[form_ids[batch]], counts)
            ], lengths_to_offsets(counts)
            transitions = np.exp(self.transitions)
            observed = np.eye(len(self.languages), dtype=np.float32)[labels[batch]]
            filtered, posteriors = forward_backward(
                self._odds(feature_ids, offsets), sequence_offsets, transitions
            )

            errors = np.repeat(posteriors - observed, counts, axis=0)
            gradients = np.column_stack(
                [
                    np.bincount(feature_ids, column, len(self.weights))
                    for column in errors.T
                ]
            )
            expected = transitions * (
                filtered[non_initial - 1].T
                @ (posteriors[non_initial] / (filtered[non_initial - 1] @ transitions))
            )
            learning_rate = _LEARNING_RATE * (1 - step / steps)
            emission_optimizer.step(
                gradients.astype(np.float32) + _REGULARIZATION * self.weights,
                learning_rate,
            )
            transition_optimizer.step(
                expected - observed[non_initial - 1].T @ observed[non_initial],
                2 * learning_rate,
            )


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's filtered (given the words so far) and smoothed (given the full sequence) label probabilities.

    To vectorise across sequences, words are packed in time-major order, longest sequence first within each position.
    """
    lengths = np.diff(offsets)
    ones = np.ones_like(transitions)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    step_offsets = lengths_to_offsets(np.bincount(positions))
    packed_indices = (
        step_offsets[positions]
        + np.argsort(np.argsort(-lengths, kind="stable"))[
            offsets_to_segment_ids(offsets)
        ]
    )
    order = np.empty_like(packed_indices)
    order[packed_indices] = np.arange(len(packed_indices))
    packed_emissions = emissions.take(order, axis=0)
    steps = range(1, len(step_offsets) - 1)

    def get_step_slices(position: int) -> tuple[slice, slice]:
        previous_start, start, end = step_offsets[position - 1 : position + 2].tolist()
        return slice(previous_start, previous_start + end - start), slice(start, end)

    forward = packed_emissions / (packed_emissions @ ones)
    backward = np.ones_like(packed_emissions)
    for previous, current in map(get_step_slices, steps):
        alpha = forward[previous].dot(transitions) * packed_emissions[current]
        forward[current] = alpha / alpha.dot(ones)
    for previous, current in map(get_step_slices, reversed(steps)):
        beta = (backward[current] * packed_emissions[current]).dot(transitions.T)
        backward[previous] = beta / beta.dot(ones)
    backward *= forward
    return forward.take(packed_indices, axis=0), (backward / (backward @ ones)).take(
        packed_indices, axis=0
    )


def _extract_alphabetic_words(texts: list[bytes]) -> tuple[Words, Words, np.ndarray]:
    """Return the words that contain a letter, the lower-cased vocabulary forms, and each word's index into them."""
    words = Words.of(texts, LETTERS_TABLE)
    vocabulary = words.vocabulary()
    terms = words.strings(vocabulary.examples).cast(pa.string())
    has_letter = np.asarray(pc.match_substring_regex(terms, r"\pL"))[vocabulary.codes]
    joined = pc.binary_join(
        to_list_array(pc.utf8_lower(terms), np.array([0, len(terms)])), " "
    )
    return (
        words.where(has_letter),
        Words.of(joined.cast(pa.binary()).to_pylist(), LETTERS_TABLE),
        vocabulary.codes[has_letter],
    )


def _hash_features(values: np.ndarray, feature_type: int) -> np.ndarray:
    return (mix_hash(values, feature_type) & np.uint64(_NUM_HASHED_FEATURES - 1)).view(
        np.int64
    )


def _sample_mixed_sequences(labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample word indices for a batch of sequences, each made of two spans in uniformly sampled languages.

    ``labels`` must be sorted.
    """
    offsets = labels.searchsorted(np.arange(labels[-1] + 2))
    positions = np.arange(_SEQUENCE_WORDS)
    language_ids = rng.integers(labels[-1] + 1, size=(2, _BATCH_SEQUENCES, 1))
    word_counts = np.diff(offsets)[language_ids]
    first_span, second_span = (
        offsets[language_ids] + (rng.integers(word_counts) + positions) % word_counts
    )
    return np.where(
        positions < rng.integers(_SEQUENCE_WORDS, size=(_BATCH_SEQUENCES, 1)),
        first_span,
        second_span,
    ).ravel()


def _build_segments(
    words: Words, labels: np.ndarray, language_names: pa.Array
) -> pa.Array:
    doc_indices = words.owners()
    boundaries = np.flatnonzero(
        np.diff(doc_indices * len(language_names) + labels, prepend=-1, append=-1)
    )
    first_words = boundaries[:-1]
    last_words = boundaries[1:] - 1
    doc_offsets = words.origins[doc_indices[first_words]]
    start = words.starts[first_words] - doc_offsets
    end = words.ends[last_words] - doc_offsets
    segments = to_struct_array(
        lang=language_names.take(labels[first_words]), start=start, end=end
    )
    return to_list_array(segments, first_words.searchsorted(words.bounds))
