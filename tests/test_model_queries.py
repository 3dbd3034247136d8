"""End-to-end tests for queries that depend on a trained model, using synthetic data with known patterns."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from ratingsflow.queries import (
    catalog,
    collaborative,
    collaborative_sql,
    content,
    preparation_sql,
)
from ratingsflow.sources.tables import load_table
from tests.comparison import assert_rows, connect_duckdb
from tests.planted_tables import write_synthetic_tables


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("market"))
    write_synthetic_tables(spark, folder)
    return folder


def query_titles_by_id(tables_dir, sql):
    return dict(
        connect_duckdb(tables_dir)
        .sql(f"SELECT movie_id, title FROM ({sql})")
        .fetchall()
    )


def test_holdout_predictions_beat_all_baselines(spark, market):
    predictions = collaborative.als_holdout_predictions(spark, market).toPandas()
    baselines = connect_duckdb(market).sql(collaborative_sql.BASELINE_ERRORS).df()
    assert len(predictions) == baselines.scored_rows[0]
    assert (
        np.sqrt(np.square(predictions.rating - predictions.prediction).mean())
        < 0.9 * baselines.rmse.min()
    )


def test_fold_in_recommends_preferred_genre_to_new_customers(spark, market):
    recs = (
        collaborative.als_fold_in(spark, market)
        .toPandas()
        .query("customer_id >= 2**32")
    )
    assert recs.groupby("customer_id").size().to_dict() == {
        customer << 32: 5 for customer in range(300, 340)
    }
    assert (recs.movie_id // 2**33 % 4 == recs.customer_id // 2**32 % 4).mean() > 0.5


def test_training_job_recommends_titles_for_every_training_customer(spark, market):
    rows = collaborative.als_training_job(spark, market).collect()
    titles = query_titles_by_id(market, preparation_sql.EXTRACTED_ITEMS)
    split_sql = f"WITH ratings AS (FROM rated_movies) {collaborative_sql.SPLIT_RATINGS}"
    train_customers = (
        connect_duckdb(market)
        .sql(f"SELECT DISTINCT customer_id FROM ({split_sql}) WHERE split = 'train'")
        .fetchall()
    )
    assert_rows([(row.customer_id,) for row in rows], train_customers)
    assert all(len(set(row.movie_ids)) == 5 and row.holdout_rmse < 0.6 for row in rows)
    assert all(
        row.recommended_movies
        == [titles[movie_id] for movie_id in row.movie_ids if titles[movie_id]]
        for row in rows
    )


def test_model_scores_are_unchanged_after_save_and_load(spark, market):
    recs = (
        collaborative.als_saved_model_job(spark, market)
        .toPandas()
        .sort_values(["customer_id", "rank"])
    )
    sampled_customers = (
        connect_duckdb(market)
        .sql(collaborative_sql.sample_customers_sql("rated_movies", 5))
        .df()
    )
    assert set(recs.customer_id) == set(sampled_customers.customer_id)
    assert (recs.score == recs.score_before_save).all()
    assert (np.diff(recs.score.to_numpy().reshape(5, 5)) <= 0).all()


def test_classifier_recovers_ground_truth_genres(spark, market):
    accuracy = (
        catalog.genre_classifier_accuracy(spark, market).toPandas().set_index("genre")
    )
    assert (accuracy.loc[["Crime", "Western"], ["precision", "recall"]] == 1).all(
        axis=None
    )


def test_segments_match_ground_truth_preferences(spark, market):
    segments = (
        content.customer_segments(spark, market)
        .toPandas()
        .query("customer_id % 2**32 == 0")
    )
    contingency_table = pd.crosstab(segments.segment, segments.customer_id // 2**32 % 4)
    assert contingency_table.max(axis=1).sum() >= 0.9 * 300
