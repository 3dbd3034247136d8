import math
import random
import re

import pytest

from ratingsflow import settings
from ratingsflow.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import assert_rows
from tests.llm.brute_force import ascii_lower
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_text

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def matches_window(window, passage, containment):
    if containment == 1 or len(passage) < len(window):
        return window == passage
    shingle_starts = range(max(len(window) - 2, 1))
    return sum(
        window[i : i + 3] == passage[i : i + 3] for i in shingle_starts
    ) >= math.ceil(containment * len(shingle_starts))


def brute_force_contamination(rows, items, containment=1):
    items = [(item_id, words) for item_id, text in items if (words := tokenize(text))]
    windows = [
        (item_id, words[i : i + 10])
        for item_id, words in items
        for i in range(max(len(words) - 9, 1))
    ]
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, window in windows:
            for i in range(len(words)):
                if words[i] == window[0] or containment < 1:
                    if matches_window(window, words[i : i + len(window)], containment):
                        matched_positions.update(range(i, i + len(window)))
                        matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_positions
        ), sorted(matched_item_ids - {None})


def collect_with_expanded_spans(df):
    return [
        (*row[:3], [pos for span in row.spans for pos in range(*span)], row.item_ids)
        for row in df.collect()
    ]


@pytest.fixture(scope="module")
def items():
    long_text_suffix = " ".join(generate_text("long", 250_000).split()[-11:])
    short_items = [
        (3, "Solo"),
        (4, "just, two"),
        (5, "ärger İÉ x1"),
        (6, None),
        (7, "?!"),
        (None, "no id here"),
    ]
    return [
        (10, generate_text(1, 14, 4)),
        (9, generate_text(1, 14, 4)),
        (9, generate_text(1, 14, 4)),
        (2, generate_text(2, 7, 4)),
        *short_items,
        (8, long_text_suffix),
    ]


@pytest.fixture(scope="module")
def rows(items):
    leaked_words = items[0][1].split()
    overlap_rows = [
        (1, "Before: " + "--\n".join(leaked_words).upper() + " after"),
        (2, " ".join(leaked_words[2:12])),
        (3, " ".join(leaked_words[:9])),
        (4, " ".join(leaked_words[9:]) + " just"),
        (5, "two solos, just_two SOLO; Ärger İÉ x1 ärger İÉ X1, no id here"),
    ]
    return (
        overlap_rows
        + [(doc_id, generate_text(doc_id, 2_000, 4)) for doc_id in range(10, 30)]
        + make_edge_case_rows(100)
        + overlap_rows[:1]
    )


@pytest.mark.parametrize(
    "limits", [{}, {settings.BROADCAST_BYTES: 0}], ids=["broadcast", "shuffled"]
)
def test_contamination_matches_brute_force(spark, configured, rows, items, limits):
    with configured(limits):
        result_df = find_contamination(
            make_corpus(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
        )
    assert_rows(
        collect_with_expanded_spans(result_df),
        list(brute_force_contamination(rows, items)),
    )


def test_partial_containment_matches_brute_force(spark):
    rng = random.Random(3)
    items = [(item_id, generate_text(item_id, 13, 30)) for item_id in range(4)]
    perturbed_texts = [
        " ".join(word if rng.random() < 0.85 else "other" for word in text.split())
        for _, text in items * 15
    ]
    rows = list(enumerate(perturbed_texts))
    expected = list(brute_force_contamination(rows, items, 0.6))
    assert expected != list(brute_force_contamination(rows, items))
    result_df = find_contamination(
        make_corpus(spark, rows),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        containment=0.6,
    )
    assert_rows(collect_with_expanded_spans(result_df), expected)


def test_only_contaminated_rows_are_dropped(spark, rows, items):
    clean_df = drop_contaminated(
        make_corpus(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert_rows(
        clean_df.select("doc_id", "window"),
        [
            (row[0], "window")
            for row in brute_force_contamination(rows, items)
            if not row[2]
        ],
    )


def test_handles_empty_corpus_and_empty_benchmark(spark, items):
    assert (
        find_contamination(
            make_corpus(spark, []), spark.createDataFrame(items, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_corpus(spark, [(1, "a b"), (2, None)]),
        spark.createDataFrame([], BENCHMARK_SCHEMA),
    )
    assert_rows(result_df, [(1, 2, 0, [], []), (2, 0, 0, [], [])])
