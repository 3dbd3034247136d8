import random

import pytest

from ratingsflow.llm.toxicity import ToxicityModel
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Made-up words that stand in for real insults.
INSULTS = ["grumblewart", "snerk", "blatherskull", "fug"]


def generate_toxic_text(seed, num_words):
    rng = random.Random(seed)
    tokens = generate_text(seed, num_words, 500).split()
    for _ in range(2 + num_words // 60):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 20 + n, 500) if n % 8 else generate_toxic_text(n, 20 + n))
        for n in range(400)
    ]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (1_000, 0), (5_000, 1)]
    labels = [
        (doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)
    ] + edge_case_labels
    return ToxicityModel.fit(
        make_corpus(spark, rows + make_edge_case_rows(1_000)),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_classifies_unseen_texts(spark, model):
    rows = [
        (
            n,
            (
                generate_toxic_text(n, n - 495)
                if n % 2
                else generate_text(n, n - 495, 500)
            ),
        )
        for n in range(500, 900)
    ]
    assert all(
        (row.score >= 0.3) == row.doc_id % 2
        for row in model.score(make_corpus(spark, rows)).collect()
    )


def test_detects_and_locates_toxic_passage_at_end_of_long_text(spark, model):
    text = f"é {generate_text(1, 200_000, 500)} {generate_toxic_text(2, 600).upper()}"
    row = model.score(make_corpus(spark, [(1, text)])).first()
    assert row.score > 0.5
    assert all(
        set(INSULTS) & set(text.encode()[start:end].decode().lower().split())
        for start, end in row.spans
    )


def test_edge_case_rows_are_scored_and_retained_with_all_columns(spark, model):
    docs = make_corpus(
        spark, [*make_edge_case_rows(0), (50, generate_toxic_text(1, 100))]
    )
    assert sum(0 <= row.score < 0.3 for row in model.score(docs).collect()) == len(
        make_edge_case_rows(0)
    )
    assert_rows(
        model.drop_toxic(docs, 0.3), collect_rows(docs.where("NOT doc_id <=> 50"))
    )


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)])
def test_missing_label_class_gives_constant_score(spark, labels, score):
    docs = make_corpus(spark, [(1, "some text"), (2, None)])
    model = ToxicityModel.fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert_rows(model.score(docs).drop("spans"), [(1, score), (2, score)])


def test_handles_empty_input(spark, model):
    assert (
        model.score(make_corpus(spark, [])).collect()
        == model.drop_toxic(make_corpus(spark, []), 0.3).collect()
        == []
    )
