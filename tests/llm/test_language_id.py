import random
from itertools import product

import numpy as np
import pytest

from ratingsflow.llm.language_id import LanguageTagger, forward_backward
from ratingsflow.llm.ragged import lengths_to_offsets
from tests.comparison import assert_rows
from tests.llm.corpora import make_corpus, make_edge_case_rows

# Three synthetic languages; the first two share half their syllables.
SYLLABLES = {
    "aa": "ka lo mi ten ra su".split(),
    "bb": "ka lo mi ché von ix".split(),
    "cc": "да не по ст ов ик".split(),
}


def generate_language_text(lang, seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (doc_id, generate_language_text(lang, doc_id, 60), lang)
        for doc_id, lang in enumerate(["aa", "aa", "aa", "bb", "cc"] * 20)
    ]
    return LanguageTagger.fit(
        make_corpus(
            spark,
            [
                *rows,
                *make_edge_case_rows(1_000),
                (2_000, "123", "digits"),
                (2_001, None, "aa"),
            ],
        )
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets([3, 0, 5, 1, 5])
    emissions = rng.random((offsets[-1], 3))
    transitions = rng.random((3, 3))
    expected = np.zeros_like(emissions)
    for start, end in zip(offsets, offsets[1:]):
        for labels in map(list, product(range(3), repeat=end - start)):
            positions = np.arange(start, end)
            expected[positions, labels] += (
                emissions[positions, labels].prod()
                * transitions[labels[:-1], labels[1:]].prod()
            )
    np.testing.assert_allclose(
        forward_backward(emissions, offsets, transitions)[1],
        expected / expected.sum(axis=1, keepdims=True),
    )


def test_predicts_language_of_unseen_texts(spark, tagger):
    languages = list(SYLLABLES) * 30
    rows = [
        (doc_id, generate_language_text(lang, 500 + doc_id, 8).upper())
        for doc_id, lang in enumerate(languages)
    ]
    assert tagger.languages == list(SYLLABLES)
    assert_rows(
        tagger.tag(make_corpus(spark, rows)).select("doc_id", "lang"),
        list(enumerate(languages)),
    )


def test_segments_multilingual_text_and_predicts_dominant_language(spark, tagger):
    segment_specs = [("aa", 2_000), ("cc", 10), ("aa", 1_000), ("bb", 27_000)]
    texts = [
        generate_language_text(lang, seed, num_words) + " "
        for seed, (lang, num_words) in enumerate(segment_specs)
    ]
    row = tagger.tag(make_corpus(spark, [(1, "".join(texts))])).first()
    assert (row.lang, round(row.score, 2)) == ("bb", 0.9)
    assert [segment.lang for segment in row.segments] == [
        lang for lang, _ in segment_specs
    ]
    expected_starts = lengths_to_offsets([len(text.encode()) for text in texts])[:-1]
    np.testing.assert_allclose(
        [segment.start for segment in row.segments], expected_starts, atol=25
    )


def test_texts_without_letters_are_undetermined(spark, tagger):
    rows = [*make_edge_case_rows(0), (20, "12 ¿… 😀 ²"), (21, "日本語")]
    tagged_rows = tagger.tag(make_corpus(spark, rows)).collect()
    assert all(
        0 < row.score <= 1 if row.lang in SYLLABLES else row[1:] == ("und", 0, [])
        for row in tagged_rows
    )
    expected = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    assert_rows([(row.doc_id, row.lang != "und") for row in tagged_rows], expected)


@pytest.mark.parametrize(
    "training, expected", [([], ("und", 0.0)), ([(1, "word", "aa")], ("aa", 1.0))]
)
def test_handles_empty_or_minimal_training_set(spark, training, expected):
    tagger = LanguageTagger.fit(make_corpus(spark, training))
    assert tagger.tag(make_corpus(spark, [(5, "some text")])).first()[1:3] == expected
    assert tagger.tag(make_corpus(spark, [])).collect() == []
