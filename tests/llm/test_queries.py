"""Validate the named queries on the sample tables using reference SQL, brute-force results or held-out accuracy."""

import zlib
from hashlib import sha256

import pandas as pd
import pytest

from ratingsflow.llm import queries, queries_sql, recipe
from tests.comparison import assert_rows, connect_duckdb
from tests.llm import test_shared_passages, test_simhash, test_substring_dedup
from tests.llm.brute_force import min_reachable_ids


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def documents(small_tables):
    return list(
        table(small_tables, "documents")[["doc_id", "text"]].itertuples(index=False)
    )


def held_out(result_df, num_folds, fold):
    rows = result_df.toPandas()
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in rows.doc_id
    ]
    return rows[rows.held_out]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION_SQL),
        (queries.repeated_lines, queries_sql.REPEATED_LINES_SQL),
    ],
    ids=["contamination", "lines"],
)
def test_query_matches_reference_sql(spark, small_tables, query, sql):
    connection = connect_duckdb(small_tables)
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{small_tables}/{name}.parquet").create_view(name)
    result_df = query(spark, small_tables)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())


def test_fingerprints_are_reported_in_hexadecimal(spark, small_tables, documents):
    ids = [row.doc_id for row in documents]
    fingerprints = [test_simhash.reference_simhash(row.text) for row in documents]
    canonical_ids = min_reachable_ids(
        fingerprints, ids, test_simhash.find_pairs_within_radius(fingerprints, 3)
    )
    hex_fingerprints = [f"{value % 2**64:016x}" for value in fingerprints]
    assert_rows(
        queries.simhash_groups(spark, small_tables),
        list(zip(ids, hex_fingerprints, canonical_ids)),
    )


def test_retained_bytes_are_reported_as_sha256_digests(spark, small_tables, documents):
    deduped_rows = test_substring_dedup.brute_force_substring_dedup(documents, 400)
    expected = [
        (*id_and_sizes, len(spans), sha256(retained_bytes).hexdigest())
        for *id_and_sizes, spans, retained_bytes in deduped_rows
    ]
    expected = [
        (*row, num_shared_words)
        for row, (_, num_shared_words, _) in zip(
            expected, test_shared_passages.brute_force_shared_passages(documents, 51)
        )
    ]
    assert_rows(queries.repeated_substrings(spark, small_tables), expected)


def test_shared_passage_below_byte_threshold_is_reported_but_not_removed(
    spark, tmp_path
):
    at_threshold, below_threshold = (
        " ".join(f"{letter}{n}" for n in range(num_words))
        for letter, num_words in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {at_threshold} two",
        f"three {at_threshold}",
        f"{below_threshold} four",
        f"five {below_threshold}",
    ]
    shared_word_counts = [51, 51, 0, 0]
    pd.DataFrame({"doc_id": range(4), "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )
    expected = [
        (n, len(text), 0, 0, sha256(text.encode()).hexdigest(), shared_word_counts[n])
        for n, text in enumerate(texts)
    ]
    assert_rows(queries.repeated_substrings(spark, str(tmp_path)), expected)


def test_language_model_scores_low_quality_text_lower(spark, medium_tables):
    rows = held_out(queries.language_model_scores(spark, medium_tables), 5, 1).merge(
        table(medium_tables, "labels")
    )
    low_quality_median, high_quality_median = (
        (rows.score / rows.n_tokens).groupby(rows.quality).median()
    )
    assert low_quality_median < high_quality_median


def test_toxicity_precision_and_recall_on_held_out_documents(spark, medium_tables):
    rows = held_out(queries.toxicity_scores(spark, medium_tables), 4, 2).merge(
        table(medium_tables, "labels")
    )
    assert rows.toxic[rows.predicted == 1].mean() >= 0.85
    assert rows.predicted[rows.toxic == 1].mean() >= 0.6


def test_language_id_accuracy_on_held_out_documents(spark, medium_tables):
    rows = held_out(queries.language_predictions(spark, medium_tables), 3, 1).merge(
        table(medium_tables, "documents")
    )
    assert (rows.lang_pred == rows.lang).mean() >= 0.97


def test_mixing_rates_match_recipe_weights(spark, medium_tables):
    plan = queries.mixing_rates(spark, medium_tables).toPandas()
    token_shares = plan.rate * plan.n_tokens / plan.n_tokens.sum()
    assert token_shares.groupby(plan.domain).sum().to_dict() == pytest.approx(
        recipe.DOMAIN_WEIGHTS, abs=0.005
    )
    assert token_shares.groupby(plan.source).sum().between(0.049, 0.051).all()
