import random
import re
from collections import Counter

import numpy as np
import pytest

from ratingsflow.llm.corpus import select_text_bytes
from ratingsflow.llm.shared_passages import find_shared_passages
from ratingsflow.llm.substring_dedup import remove_repeated_substrings
from tests.comparison import assert_rows
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_text


def brute_force_shared_passages(rows, window_size):
    def hash_windows(text):
        words = text.lower().split()
        return [
            hash(tuple(words[i : i + window_size]))
            for i in range(len(words) - window_size + 1)
        ]

    texts = [(text or "").encode() for _, text in rows]
    doc_frequencies = Counter(
        window_hash for text in texts for window_hash in set(hash_windows(text))
    )
    for (doc_id, _), text in zip(rows, texts):
        words = list(re.finditer(rb"\S+", text))
        shared_mask = np.zeros(len(words), bool)
        for i, window_hash in enumerate(hash_windows(text)):
            if doc_frequencies[window_hash] > 1:
                shared_mask[i : i + window_size] = True
        word_spans = np.flatnonzero(
            np.diff(shared_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, int(shared_mask.sum()), [
            [words[start].start(), words[end - 1].end()] for start, end in word_spans
        ]


def assert_equals_brute_force(spark, rows, window_size):
    deduped_rows = remove_repeated_substrings(
        make_corpus(spark, rows), min_shared_words=window_size
    ).collect()
    actual = [
        (row.doc_id, row.n_shared_words, [list(span) for span in row.shared_spans])
        for row in deduped_rows
    ]
    assert_rows(actual, list(brute_force_shared_passages(rows, window_size)))


def test_passage_lengths_around_threshold_match_brute_force(spark):
    passages = [
        generate_text(f"passage {size}", size)
        for size in (18, 49, 50, 51, 52, 60, 101, 102, 300)
    ]
    rows = [
        (n, f"{generate_text(n, n)} é{n} {passage} {generate_text(-n - 50, n % 3)}")
        for n, passage in enumerate(passages * 2)
    ]
    words_to_split = generate_text("halves", 80).split()
    self_repeated_text = generate_text("own", 120)
    whitespace_text = generate_text("spaced", 55)
    rows += enumerate(
        map(" ".join, [words_to_split, words_to_split[:40], words_to_split[40:]]),
        start=20,
    )
    rows += [
        (23, f"{self_repeated_text} and {self_repeated_text}"),
        (24, self_repeated_text[100:350]),
        (25, whitespace_text),
        (26, whitespace_text.upper().replace(" ", "\n\t")),
    ]
    rows += [(27, generate_text("long", 250_000)[-350:]), *make_edge_case_rows(100)]
    assert_equals_brute_force(spark, rows, 51)


@pytest.mark.parametrize("size", [1, 7, 20])
def test_highly_repetitive_text(spark, size):
    rng = random.Random(size)
    fragments = [
        generate_text(rng.random(), rng.randrange(1, 15), 3) for _ in range(12)
    ] + ["w0 " * 25]
    texts = [
        " ".join(rng.choices([*fragments, f"own{n}"], k=rng.randrange(8)))
        for n in range(150)
    ]
    assert_equals_brute_force(
        spark, [(n, f"{text} " * (1 + n % 3)) for n, text in enumerate(texts)], size
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "too short"), (3, "too short")]],
    ids=["empty", "short"],
)
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_equals_brute_force(spark, rows, 51)


def test_rejects_zero_passage_length(spark):
    with pytest.raises(ValueError, match="at least one word"):
        find_shared_passages(select_text_bytes(make_corpus(spark, [])), 0)
