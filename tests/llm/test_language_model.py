import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ratingsflow.llm.attention import ModelConfig, AttentionModel
from ratingsflow.llm.language_model import TrainingConfig, score_documents
from ratingsflow.llm.subwords import SubwordEncoder, read_ranks, unpack_token_ids
from ratingsflow.llm.words import NON_SPACE_TABLE, Words
from tests.comparison import assert_rows, collect_rows
from tests.llm.brute_force import ascii_lower
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_text

TINY_ARCHITECTURE = ModelConfig(width=4, stride=3, overlap=2, branches=4)
VOCAB_SIZE = 30


@pytest.fixture
def model():
    rng = np.random.default_rng(1)
    initial_model = AttentionModel(
        TINY_ARCHITECTURE, rng.integers(1, 50, VOCAB_SIZE).astype(float), exp=np.exp
    )
    return initial_model.with_weights(rng.normal(0, 0.6, len(initial_model.weights)))


def collect_by_doc_id(scored_df):
    return scored_df.toPandas().set_index("doc_id").sort_index()


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def next_token_probabilities(model, prefix):
    """Return the next-token distribution, conditioned on the part of ``prefix`` inside the token's context window."""
    parameters = TINY_ARCHITECTURE.views(model.weights)
    context_length = (
        TINY_ARCHITECTURE.overlap + 1 + len(prefix) % TINY_ARCHITECTURE.stride
    )
    context = parameters["embedding"][
        model.leaf_of[([model.end] * context_length + prefix)[-context_length:]]
    ]
    attention = softmax(
        context @ (context[-1] @ parameters["query_key"])
        + parameters["distance_bias"][:context_length][::-1]
    )
    hidden = np.append(context[-1] + attention @ context @ parameters["value"], 1)
    leaf_probs = softmax(parameters["branch"] @ hidden)[:, None] * [
        softmax(leaf @ hidden) for leaf in parameters["leaf"]
    ]
    return leaf_probs.ravel()[model.leaf_of] * 10**model.log_share


def test_windows_score_each_token_once_from_preceding_tokens_only(model):
    sequences = [
        np.random.default_rng(length).integers(VOCAB_SIZE - 1, size=length)
        for length in (0, 1, 2, 3, 10, 700)
    ]
    for token_ids, score in zip(sequences, model.log10_probabilities(sequences)):
        tokens = [*token_ids, model.end]
        distributions = [
            next_token_probabilities(model, tokens[:i]) for i in range(len(tokens))
        ]
        assert np.allclose(np.sum(distributions, axis=1), 1, atol=1e-5)
        assert score == pytest.approx(
            sum(
                math.log10(probs[token]) for probs, token in zip(distributions, tokens)
            ),
            rel=1e-5,
        )


def test_piecewise_exp_approximation_scores_within_tolerance(model):
    sequences = list(np.random.default_rng(0).integers(VOCAB_SIZE - 1, size=(5, 300)))
    approx_model = AttentionModel(TINY_ARCHITECTURE, model.counts, model.weights)
    np.testing.assert_allclose(
        approx_model.log10_probabilities(sequences),
        model.log10_probabilities(sequences),
        rtol=2e-3,
    )


def test_gradient_matches_finite_differences(model):
    sequences = [
        np.random.default_rng(length).integers(VOCAB_SIZE - 1, size=length)
        for length in (4, 12)
    ]

    def loss(delta):
        return -model.with_weights(model.weights + delta).log10_probabilities(
            sequences
        ).sum() * math.log(10)

    numerical_gradient = [
        (loss(step) - loss(-step)) / 0.01 for step in 0.005 * np.eye(len(model.weights))
    ]
    np.testing.assert_allclose(
        model.gradient(*model.windows(sequences)[:2]), numerical_gradient, atol=2e-3
    )


def test_frequent_subwords_get_dedicated_leaves_and_nearby_rare_subwords_share_a_leaf():
    counts = np.where(np.arange(28) % 2, 1.0, 100.0)
    token_to_leaf = AttentionModel(TINY_ARCHITECTURE, counts).leaf_of
    assert token_to_leaf[::2].tolist() == [0, *range(2, 9), *range(10, 16)]
    assert token_to_leaf[1::2].tolist() == [1] * 7 + [9] * 7


def test_epoch_count_is_higher_for_small_corpora_and_at_least_one():
    config = TrainingConfig(fewest_tokens=1_000, most_passes=5)
    assert [
        config.passes(num_tokens) for num_tokens in (0, 10, 400, 1_000, 10**12)
    ] == [5, 5, 3, 1, 1]
    assert TrainingConfig(fewest_tokens=0).passes(10) == 1


def test_subword_encoding_round_trips():
    encoder = SubwordEncoder(read_ranks())
    texts = [(text or "").encode() for _, text in make_edge_case_rows(0)]
    words = Words.of(texts, NON_SPACE_TABLE)
    encoded = unpack_token_ids(encoder.encode(words, words.vocabulary()).tolist())
    decoded = [
        b"".join(encoder.spellings[token_id] for token_id in token_ids)
        for token_ids in encoded
    ]
    assert decoded == [
        b"".join(b" " + word for word in text.lower().split()) for text in texts
    ]


@pytest.mark.parametrize("frequent_words", [0, 300, 100_000])
def test_unigram_baseline_matches_brute_force_for_any_frequent_word_limit(
    spark, frequent_words
):
    rows = [
        (doc_id, generate_text(doc_id, 30, 9_000)) for doc_id in range(20)
    ] + make_edge_case_rows(100)
    held_out_flags = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    tokenized_docs = [
        [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), None] for _, text in rows
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out_flags)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),)
        for (doc_id, _), tokens, is_held_out in zip(
            rows, tokenized_docs, held_out_flags
        )
    ]
    scored_rows = collect_rows(
        score_documents(
            make_corpus(spark, rows),
            col("doc_id") % 3 == 0,
            frequent_words=frequent_words,
        )
    )
    assert_rows([row[:6] for row in scored_rows], expected)
    assert all(-math.inf < row[6] < 0 for row in scored_rows)


def test_model_learns_word_order_from_training_rows_only(spark):
    rng = random.Random(0)
    sentences = ["the cat sat on a mat", "my dog ran to his house", "we like green tea"]
    rows = [(doc_id, " ".join(rng.choices(sentences, k=40))) for doc_id in range(200)]
    shuffled_row = (
        -1,
        " ".join(rng.sample(rows[0][1].split(), len(rows[0][1].split()))),
    )
    scores, scores_with_extra_holdout = (
        collect_by_doc_id(
            score_documents(
                make_corpus(spark, input_rows, num_partitions), col("doc_id") <= 0
            )
        )
        for input_rows, num_partitions in (
            ([*rows, shuffled_row], 2),
            ([*rows, shuffled_row, (-2, generate_text(1, 3_000))], 7),
        )
    )
    assert scores.score[0] > 0.3 * scores.base_score[0]
    assert scores.score[-1] < scores.base_score[-1]
    np.testing.assert_allclose(
        scores.score, scores_with_extra_holdout.score.drop(-2), rtol=1e-3
    )


def test_handles_empty_training_set(spark):
    assert score_documents(make_corpus(spark, [])).collect() == []
    (row,) = score_documents(make_corpus(spark, [(1, "a b")]), lit(True)).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0)
    assert row.score == pytest.approx(-3 * math.log10(len(read_ranks()) + 1), rel=1e-4)
