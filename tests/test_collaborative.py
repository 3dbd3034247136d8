"""Tests for the ALS model: holdout accuracy, and recommendations compared with brute force over the fitted factors."""

import numpy as np
import pytest
from pyspark.sql.functions import avg

from ratingsflow import settings
from ratingsflow.queries import collaborative, collaborative_sql, content, content_sql
from ratingsflow.sources.tables import load_table
from tests.comparison import assert_rows, connect_duckdb

RATINGS_SCHEMA = "customer_id bigint, movie_id bigint, rating int"


@pytest.fixture(scope="module")
def ratings(spark, medium_tables):
    return load_table(spark, medium_tables, "ratings")


def mean_rating_lift(recommendations, ratings):
    """Return the average of the recommended movies' mean ratings minus the global mean rating."""
    movie_means = ratings.groupBy("movie_id").agg(avg("rating").alias("stars"))
    return (
        recommendations.join(movie_means, "movie_id").agg(avg("stars")).first()[0]
        - ratings.agg(avg("rating")).first()[0]
    )


def assert_factors_optimal(customer_factors, movie_factors, ratings_pdf):
    for customer_id, customer_ratings in ratings_pdf.groupby("customer_id"):
        solution = customer_factors.loc[customer_id].to_numpy()
        design_matrix = movie_factors.loc[customer_ratings.movie_id].to_numpy()
        gradient = (
            design_matrix.T
            @ (design_matrix @ solution - customer_ratings.rating.to_numpy())
            / len(customer_ratings)
            + 0.05 * solution
        )
        assert solution.min() >= 0
        assert gradient.min() > -1e-5
        assert np.abs(gradient * solution).max() < 1e-5


def test_grid_search_beats_global_mean_baseline_and_flags_best_trial(
    spark, medium_tables
):
    trials = (
        collaborative.als_grid_search(spark, medium_tables).orderBy("trial").collect()
    )
    baseline = (
        connect_duckdb(medium_tables)
        .sql(
            f"FROM ({collaborative_sql.BASELINE_ERRORS}) WHERE predictor = 'global_mean'"
        )
        .fetchall()
    )
    assert [trial.factor_count for trial in trials] == [10, 20]
    assert_rows(
        [("global_mean", trial.scored_rows, trial.baseline_rmse) for trial in trials],
        baseline * 2,
    )
    assert all(trial.rmse < 0.9 * trial.baseline_rmse for trial in trials)
    assert [trial for trial in trials if trial.is_best] == [
        min(trials, key=lambda trial: trial.rmse)
    ]


def test_comparison_evaluates_all_recommenders_on_same_customers(spark, odd_tables):
    metrics = {
        row.recommender: row
        for row in content.recommender_comparison(spark, odd_tables).collect()
    }
    expected = (
        connect_duckdb(odd_tables)
        .sql(f"SELECT * FROM ({content_sql.CONTENT_HOLDOUT_QUALITY}) WHERE cutoff = 10")
        .fetchall()
    )
    assert metrics.keys() == {"als", "content", "hybrid", "popularity"}
    assert_rows([metrics["content"][1:8]], expected)
    assert len({row.customer_count for row in metrics.values()}) == 1
    assert all(
        row[f"overlap_{name}"] == 1 and 0 < row.catalog_coverage <= 1
        for name, row in metrics.items()
    )
    assert metrics["als"].overlap_content == pytest.approx(
        metrics["content"].overlap_als, rel=0.05
    )
