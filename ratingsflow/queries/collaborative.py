"""Queries for train/test splits, baselines, ALS and hybrid recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsflow.operators import baselines, evaluation, hybrid, sampling
from ratingsflow.operators.collaborative.fold_in import recommend_for_new_customers
from ratingsflow.operators.collaborative.model import (
    all_factors,
    predict_ratings,
    restricted_to,
)
from ratingsflow.operators.collaborative.serving import (
    recommend_by_als,
    similar_by_factors,
)
from ratingsflow.operators.collaborative.training import fit_als, tune_als
from ratingsflow.operators.content.personal import recommend_by_content
from ratingsflow.operators.events import filter_valid_events
from ratingsflow.operators.history import attach_recommendation_titles
from ratingsflow.plans import retraining, training
from ratingsflow.queries.content import fit_content_model
from ratingsflow.runtime import run_concurrently, materialize, scratch_path
from ratingsflow.sources.delivery import RawTables
from ratingsflow.sources.tables import load_table, table_path


def _load_train_test_split(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return sampling.split_ratings(load_table(spark, folder, "ratings"))


def customer_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 100 distinct customers."""
    return sampling.sample_keys(
        load_table(spark, folder, "ratings"), "customer_id", 100
    )


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Label each rating as train or test using a deterministic, roughly 80/20 split."""
    return sampling.with_split_label(load_table(spark, folder, "ratings"))


def baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the holdout RMSE of the global, per-movie and per-customer mean baselines."""
    return baselines.baseline_errors(*_load_train_test_split(spark, folder))


def cold_start_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count holdout ratings by whether their customer and movie appear in the training set."""
    return evaluation.cold_start_counts(*_load_train_test_split(spark, folder))


def rating_biases(spark: SparkSession, folder: str) -> DataFrame:
    """Jointly estimate movie and customer biases relative to the global mean rating."""
    return baselines.fit_biases(load_table(spark, folder, "ratings"))


def popular_recommendation_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend to each customer the five most-rated movies they have not rated."""
    return baselines.popular_lists(
        load_table(spark, folder, "ratings"), load_table(spark, folder, "movies")
    )


def als_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten non-negative latent factors for each customer and movie."""
    return all_factors(fit_als(load_table(spark, folder, "ratings")))


def als_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the holdout ratings whose customer and movie both appear in the training set."""
    train, test = _load_train_test_split(spark, folder)
    return predict_ratings(fit_als(train), test)


def als_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Compare holdout error at ALS ranks 10 and 20 and flag the best trial."""
    _, trials = tune_als(*_load_train_test_split(spark, folder))
    return trials


def als_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's top five ALS recommendations with titles, including already rated movies."""
    recommendations = recommend_by_als(fit_als(load_table(spark, folder, "ratings")))
    return attach_recommendation_titles(
        recommendations, load_table(spark, folder, "movies")
    )


def als_unseen_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's top five ALS recommendations, excluding already rated movies."""
    ratings = load_table(spark, folder, "ratings")
    return recommend_by_als(fit_als(ratings), seen=ratings)


def als_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's ten nearest neighbours in the latent factor space."""
    return similar_by_factors(fit_als(load_table(spark, folder, "ratings")))


def als_fold_in(spark: SparkSession, folder: str) -> DataFrame:
    """Fold in new customers from the rating feed and recommend five movies to each, without retraining."""
    return recommend_for_new_customers(
        fit_als(load_table(spark, folder, "ratings")),
        filter_valid_events(load_table(spark, folder, "rating_feed")),
    )


def hybrid_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Rerank each customer's 50 unseen content-based candidates by ALS prediction and return the top ten."""
    ratings = load_table(spark, folder, "ratings")
    content_model, als_model = run_concurrently(
        spark, lambda: fit_content_model(spark, folder), lambda: fit_als(ratings)
    )
    return hybrid.rerank_by_prediction(
        recommend_by_content(content_model, ratings, hybrid.SHORTLIST_LENGTH), als_model
    )


def als_training_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tune an ALS model on the combined table, save it and recommend five titles per customer."""
    model = training.train_collaborative(
        spark, table_path(folder, "rated_movies"), scratch_path(spark, "factor_model")
    )
    return training.collaborative_lists(
        model, load_table(spark, folder, "rated_movies")
    )


def als_saved_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five titles to each of five sampled customers, scored by both the reloaded and original models."""
    combined_path = table_path(folder, "rated_movies")
    model_path = scratch_path(spark, "factor_model")
    trained_model = training.train_collaborative(spark, combined_path, model_path)
    loaded_model = training.train_collaborative(
        spark, combined_path, model_path, load_saved=True
    )
    sample = training.collaborative_sample(
        loaded_model, load_table(spark, folder, "rated_movies")
    )
    scored = pairs = materialize(sample.drop("score"))
    for model, score_col in (
        (loaded_model, "score"),
        (trained_model, "score_before_save"),
    ):
        scored = predict_ratings(restricted_to(model, pairs), scored).withColumnRenamed(
            "prediction", score_col
        )
    return scored


def als_retraining_job(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain ALS with the rating feed merged in and report whether it outperforms and replaces the saved model."""
    ratings = load_table(spark, folder, "ratings")
    feed = load_table(spark, folder, "rating_feed")
    return retraining.retrain_collaborative(
        ratings, feed, scratch_path(spark, "factor_model")
    )


def raw_to_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the raw data, train and save both models, and return their recommendations."""
    stop_words = load_table(spark, folder, "stop_words")
    return training.raw_to_recommendations(
        RawTables(spark, folder), scratch_path(spark, "work"), stop_words
    )
