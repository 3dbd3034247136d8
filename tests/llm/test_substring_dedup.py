import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratingsflow.llm import prefix_free
from ratingsflow.llm.substring_dedup import remove_repeated_substrings
from tests.comparison import assert_rows
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_text


def brute_force_substring_dedup(rows, window_size):
    def hash_windows(text):
        return [
            hash(text[i : i + window_size]) for i in range(len(text) - window_size + 1)
        ]

    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        window_hash for text in texts for window_hash in hash_windows(text)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for i, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                removed_mask[i : i + window_size] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(text), int(removed_mask.sum()), spans, np.frombuffer(
            text, np.uint8
        )[~removed_mask].tobytes()


def assert_equals_brute_force(spark, rows, window_size, **options):
    deduped_rows = remove_repeated_substrings(
        make_corpus(spark, rows), window_size, **options
    ).collect()
    actual = [
        (*row[:3], [list(span) for span in row.spans], bytes(row.kept))
        for row in deduped_rows
    ]
    assert_rows(actual, list(brute_force_substring_dedup(rows, window_size)))


def test_passage_lengths_around_threshold_match_brute_force(spark):
    passages = [
        generate_text(size, 200)[:size]
        for size in (205, 398, 399, 400, 401, 402, 597, 900)
    ]
    rows = [
        (n, f"{generate_text(n, n)}{'<>'[n // 8]}{passage}{'<>'[n // 8]}")
        for n, passage in enumerate(passages * 2)
    ]
    text_to_split = generate_text("halves", 200)[:500]
    rows += enumerate(
        [
            text_to_split,
            text_to_split[:250],
            text_to_split[250:],
            "é" * 200,
            "ab" * 201,
            "è" + "ü" * 200,
        ],
        start=20,
    )
    rows += [
        (26, generate_text("long", 250_000)[-450:]),
        (27, generate_text("long", 250_000)[130_800:131_400]),
        *make_edge_case_rows(100),
    ]
    assert_equals_brute_force(spark, rows, 400)


@pytest.mark.parametrize(
    "size, bucket_rows", [(9, 512), (16, 512), (33, 512), (33, 3), (51, 1)]
)
def test_highly_repetitive_text(spark, size, bucket_rows):
    rng = random.Random(size)
    fragments = [
        "".join(rng.choices("ab\x00é", k=rng.randrange(1, 25))) for _ in range(12)
    ] + ["a" * 20]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for doc_id in range(150)
    ]
    assert_equals_brute_force(spark, rows, size, bucket_rows=bucket_rows)


def test_handles_skewed_buckets_at_boundaries_of_frequent_passages(spark):
    passages = [generate_text("common", 200)[:size] for size in (300, 402, 700)]
    rows = [
        (
            n,
            f"{generate_text(n, n % 60, 3)}{passages[n % 3]}{generate_text(-n, n % 50, 3)}",
        )
        for n in range(240)
    ]
    assert_equals_brute_force(spark, rows, 400, bucket_rows=5)


@given(st.text("abc", min_size=40, max_size=200).map(str.encode), st.integers(9, 40))
def test_every_window_contains_a_complete_trigger(data, window_size):
    triggers = np.concatenate(list(prefix_free.find_triggers(data, window_size)))
    starts = np.arange(len(data) - window_size + 1)
    assert (
        triggers[triggers.searchsorted(starts)]
        + prefix_free.max_trigger_length(window_size)
        <= starts + window_size
    ).all()


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(make_corpus(spark, [])).collect() == []
