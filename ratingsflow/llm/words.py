"""Vectorised tokenisation and word hashing for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from ratingsflow.llm.ragged import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sliding_integers,
    segment_sums,
)


def _build_translation_table(separators: str) -> bytes:
    """Build a translation table that lower-cases A-Z and maps the separators to spaces."""
    return bytes(
        ord(" ") if chr(byte) in separators else byte for byte in range(256)
    ).lower()


_ASCII_CHARS = [chr(code) for code in range(128)]

# Translation tables that define word characters. Non-ASCII characters are always treated as part of a word.
NON_SPACE_TABLE = _build_translation_table(string.whitespace)
ALPHANUMERIC_TABLE = _build_translation_table(
    "".join(char for char in _ASCII_CHARS if not char.isalnum())
)
LETTERS_TABLE = _build_translation_table(
    "".join(char for char in _ASCII_CHARS if not char.isalpha())
)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix_hash(values: np.ndarray, salt) -> np.ndarray:
    """Hash unsigned 64-bit values with SplitMix64, using a scalar or array salt."""
    mixed = values + np.atleast_1d(salt).astype(np.uint64) * _GOLDEN
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, stored as offsets into one byte buffer.

    Word ``j`` is ``data[starts[j]:ends[j]]``. Text ``i`` starts at byte ``origins[i]`` and word index ``bounds[i]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], translation_table: bytes) -> Words:
        data = b" ".join([b"", *texts, b""]).translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        return cls(
            data,
            edges[::2] + 1,
            edges[1::2] + 1,
            lengths_to_offsets([len(text) + 1 for text in texts]) + 1,
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def bounds(self) -> np.ndarray:
        return self.starts.searchsorted(self.origins)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)

    def where(self, mask: np.ndarray) -> Words:
        return Words(self.data, self.starts[mask], self.ends[mask], self.origins)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        blocks = sliding_integers(self.data, "<u8")
        lengths = (self.ends - self.starts).clip(0, max_bytes)
        hashes = mix_hash(
            blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = (
            blocks[self.starts[word_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_words] += segment_sums(
            mix_hash(tail_blocks, -offsets), lengths_to_offsets(tail_counts), np.uint64
        )
        return hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as an Arrow binary array."""
        lengths = self.ends[indices] - self.starts[indices]
        content = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices], lengths)
        ]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
            pa.py_buffer(content),
        ]
        return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)

    def vocabulary(self) -> Vocabulary:
        codes, hashes = pd.factorize(
            self.hashes().view(np.int64), size_hint=len(self) // 4
        )
        examples = np.empty(len(hashes), np.int64)
        examples[codes] = np.arange(len(codes))
        return Vocabulary(codes, hashes, examples)


@dataclass(frozen=True)
class Vocabulary:
    """Dictionary encoding of a batch: a code per word, plus the hash and the index of one occurrence per code."""

    codes: np.ndarray
    hashes: np.ndarray
    examples: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.codes, minlength=len(self.hashes))
