"""Prefix-free parsing (Boucher et al., 2019): split bytes into phrases and use them to sort suffixes.

A trigger is a string whose minimum rolling hash is at its first or last position. This depends only on the string's
content, so identical passages are split identically. Unlike the hash-modulo rule, it also guarantees a trigger in
every window. A phrase extends from just after the start of one trigger to the end of the next. Phrase suffixes that
contain the whole closing trigger are prefix-free, so text suffixes can be sorted first by phrase suffix and then by
the parse suffix starting at that trigger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ratingsflow.llm.ragged import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sliding_integers,
)

_HASHED_BYTES = 8
# 64-bit golden ratio constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_BYTES = 1 << 17

MIN_WINDOW_BYTES = _HASHED_BYTES + 1


def max_trigger_length(window_bytes: int) -> int:
    """Return the maximum trigger length that guarantees a trigger in every string of ``window_bytes`` bytes."""
    return (window_bytes - _HASHED_BYTES + 1) // 2 + _HASHED_BYTES


def find_triggers(data: bytes, window_bytes: int) -> Iterator[np.ndarray]:
    """Yield the start positions of triggers, one array per block."""
    trigger_length = max_trigger_length(window_bytes)
    span = trigger_length - _HASHED_BYTES
    for block_start in range(0, len(data) - trigger_length + 1, _BLOCK_BYTES):
        block = data[block_start : block_start + _BLOCK_BYTES + trigger_length - 1]
        rolling_hashes = (
            sliding_integers(block, "<u8")[: 1 - _HASHED_BYTES] * _HASH_MULTIPLIER
        )
        min_hashes = hashes = (rolling_hashes >> np.uint64(32)).astype(np.uint32)
        width = 1
        while width <= span:
            step = min(width, span + 1 - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        yield block_start + np.flatnonzero(
            (min_hashes == hashes[:-span]) | (min_hashes == hashes[span:])
        )


def find_repeated_windows(
    segments: list[bytes], trigger_offsets: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the windows that occur more than once, and each segment's offsets into that mask.

    All windows in segment ``i`` must share the same first trigger, ``trigger_offsets[i]`` bytes into the segment.
    """
    parse_ranks, lcp = _rank_parse_suffixes(
        [
            segment[offset:]
            for segment, offset in zip(segments, trigger_offsets.tolist())
        ],
        window_bytes,
    )
    # Two parse suffixes share their first ``window_bytes - d`` bytes if and only if their ids in column ``d`` match.
    prefix_ids = np.cumsum(
        lcp[:, None]
        < window_bytes - np.arange(window_bytes - max_trigger_length(window_bytes) + 1),
        0,
        np.int32,
    )
    trigger_ids = prefix_ids[parse_ranks, -1].tolist()
    dictionary: dict[tuple[bytes, int], int] = {}
    phrase_ids = [
        dictionary.setdefault((segment[:offset], trigger_id), len(dictionary))
        for segment, offset, trigger_id in zip(
            segments, trigger_offsets.tolist(), trigger_ids
        )
    ]
    dictionary_ranks, phrase_starts = _rank_dictionary_suffixes(list(dictionary))

    window_counts = np.array([len(segment) for segment in segments]) - window_bytes + 1
    segment_offsets = lengths_to_offsets(window_counts)
    segment_ids = offsets_to_segment_ids(segment_offsets)
    window_starts = concat_ranges(np.zeros_like(window_counts), window_counts)
    phrase_keys = dictionary_ranks[
        phrase_starts[phrase_ids][segment_ids] + window_starts
    ]
    parse_keys = parse_ranks[segment_ids]
    suffix_array = np.argsort(phrase_keys * len(segments) + parse_keys)
    ties = np.flatnonzero(np.diff(phrase_keys[suffix_array]) == 0)
    left = suffix_array[ties]
    right = suffix_array[ties + 1]
    trigger_distances = trigger_offsets[segment_ids[left]] - window_starts[left]
    is_match = (
        prefix_ids[parse_keys[left], trigger_distances]
        == prefix_ids[parse_keys[right], trigger_distances]
    )
    is_repeated = np.zeros(segment_offsets[-1], bool)
    is_repeated[left[is_match]] = is_repeated[right[is_match]] = True
    return is_repeated, segment_offsets


def _rank_parse_suffixes(
    suffixes: list[bytes], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parse's inverse suffix array and longest common prefix (LCP) array, comparing up to ``depth`` bytes.

    Phrases are prefix-free, so sorting the suffixes bytewise is equivalent to sorting them phrase by phrase.
    """
    padded = np.array(suffixes, f"S{depth}")
    suffix_array = padded.argsort()
    sorted_bytes = padded[suffix_array].view(np.uint8).reshape(-1, depth)
    mismatches = sorted_bytes[1:] != sorted_bytes[:-1]
    return suffix_array.argsort(), np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    )


def _rank_dictionary_suffixes(
    phrases: list[tuple[bytes, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dictionary's inverse suffix array, built by prefix doubling, and each phrase's start offset in it.

    A phrase's closing trigger is encoded as one symbol. Identical suffixes of different phrases get the same rank.
    """
    offsets = lengths_to_offsets([len(body) + 1 for body, _ in phrases])
    ranks = np.frombuffer(
        b"".join(body + b"\0" for body, _ in phrases), np.uint8
    ).astype(np.int64)
    ranks[offsets[1:] - 1] = [256 + trigger_id for _, trigger_id in phrases]
    positions = np.arange(offsets[-1])
    phrase_ends = np.repeat(offsets[1:] - 1, np.diff(offsets))
    prefix_length, num_distinct = 1, 0
    while True:
        keys, ranks = np.unique(
            ranks << 32 | ranks[np.minimum(positions + prefix_length, phrase_ends)],
            return_inverse=True,
        )
        if len(keys) == num_distinct or 2 * prefix_length >= np.diff(offsets).max():
            return ranks, offsets[:-1]
        prefix_length = 2 * prefix_length
        num_distinct = len(keys)
