"""Queries for content-based features, similarity and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratingsflow.operators.content import (
    calibration,
    features,
    personal,
    requests,
    similarity,
)
from ratingsflow.operators.content.model import ContentModel
from ratingsflow.operators.content.space import FeatureSpace, label_tfidf, text_tfidf
from ratingsflow.operators.history import attach_recommendation_titles
from ratingsflow.operators.joins import join_lookup
from ratingsflow.operators.segments import segment_customers
from ratingsflow.operators.upserts import get_latest_updates
from ratingsflow.plans import holdout, retraining, training
from ratingsflow.runtime import run_concurrently, scratch_path
from ratingsflow.sources import model_store
from ratingsflow.sources.tables import load_table, table_path

# Fraction of the exact top-k results that approximate search aims to return.
TARGET_RECALL = 0.95


def fit_content_model(spark: SparkSession, folder: str) -> ContentModel:
    return ContentModel.fit(
        load_table(spark, folder, "movies"), load_table(spark, folder, "stop_words")
    )


def _fit_feature_space(spark: SparkSession, folder: str) -> FeatureSpace:
    return FeatureSpace.fit(
        load_table(spark, folder, "movies"), load_table(spark, folder, "stop_words")
    )


def _build_model_and_holdout(spark: SparkSession, folder: str) -> list:
    ratings = load_table(spark, folder, "ratings")
    movies = load_table(spark, folder, "movies")
    return run_concurrently(
        spark,
        lambda: fit_content_model(spark, folder),
        lambda: holdout.Holdout.of(ratings, movies),
    )


def genre_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each movie's genres."""
    return label_tfidf(load_table(spark, folder, "movies"))


def overview_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30 most frequent overview terms and their inverse document frequencies."""
    movies = load_table(spark, folder, "movies")
    terms = features.build_text_vocabulary(
        movies, movies.count(), load_table(spark, folder, "stop_words")
    )
    return terms.select(
        col("feature").alias("term"), "rank", "total_count", "movie_count", "idf"
    )


def overview_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each overview as an L2-normalized TF-IDF vector over the 30-term vocabulary."""
    return text_tfidf(
        load_table(spark, folder, "movies"), load_table(spark, folder, "stop_words")
    )


def scaled_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scale the vote average and log vote count to [0, 1]."""
    return features.scale_votes(load_table(spark, folder, "movies"))


def item_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's non-zero features with their indices in the feature vector."""
    return _fit_feature_space(spark, folder).feature_rows(
        load_table(spark, folder, "movies")
    )


def updated_movie_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode new and updated movies using a saved and reloaded feature space."""
    path = scratch_path(spark, "feature_space")
    model_store.save_feature_space(spark, _fit_feature_space(spark, folder), path)
    return model_store.load_feature_space(spark, path).feature_rows(
        get_latest_updates(load_table(spark, folder, "movie_updates"))
    )


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build each customer's profile as the mean feature vector of the movies they have rated."""
    return personal.taste_profiles(
        fit_content_model(spark, folder), load_table(spark, folder, "ratings")
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer to one of eight segments by genre preference."""
    return segment_customers(
        load_table(spark, folder, "ratings"), load_table(spark, folder, "movies")
    )


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar movies of every movie."""
    model = fit_content_model(spark, folder)
    return training.titled_neighbours(model, similarity.similar_items(model))


def approx_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return ten approximate nearest neighbours per movie, at lower cost than exact search."""
    return similarity.similar_items(
        fit_content_model(spark, folder), recall=TARGET_RECALL
    )


def reweighted_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's ten nearest neighbours under each named weight profile."""
    profiles = similarity.weight_profiles(load_table(spark, folder, "weight_updates"))
    return similarity.similar_items_by_profile(
        fit_content_model(spark, folder), profiles
    )


def similar_movie_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate movies, such as different editions of the same film."""
    return similarity.near_repeat_groups(fit_content_model(spark, folder))


def new_movie_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Add new movies to a saved model and return the nearest neighbours of all movies."""
    model_path = scratch_path(spark, "content_model")
    model_store.save_content_model(
        similarity.with_neighbours(fit_content_model(spark, folder)), model_path
    )
    updated_model = training.add_new_movies(
        load_table(spark, folder, "movie_updates"), model_path
    )
    return join_lookup(
        updated_model.neighbours,
        updated_model.movies.select("movie_id", "is_new"),
        "movie_id",
    )


def content_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend to each customer the ten unseen movies most similar to their rating history."""
    recommendations = personal.recommend_by_content(
        fit_content_model(spark, folder), load_table(spark, folder, "ratings")
    )
    return attach_recommendation_titles(
        recommendations, load_table(spark, folder, "movies")
    )


def approx_content_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's approximate top ten unseen movies, at lower cost than exact search."""
    return personal.recommend_by_content(
        fit_content_model(spark, folder),
        load_table(spark, folder, "ratings"),
        recall=TARGET_RECALL,
    )


def similar_titles_on_request(spark: SparkSession, folder: str) -> DataFrame:
    """Return the movies most similar to each requested title, with cosine similarity per feature group."""
    return requests.answer_title_requests(
        fit_content_model(spark, folder), load_table(spark, folder, "rec_requests")
    )


def content_recommendations_on_request(spark: SparkSession, folder: str) -> DataFrame:
    """Return personalized recommendations for each request, limited to its ``top_n``."""
    ratings = load_table(spark, folder, "ratings")
    rec_requests = load_table(spark, folder, "rec_requests")
    return requests.answer_customer_requests(
        fit_content_model(spark, folder), ratings, rec_requests
    )


def request_score_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each requested title's score for the requesting customer by feature group."""
    ratings = load_table(spark, folder, "ratings")
    rec_requests = load_table(spark, folder, "rec_requests")
    return requests.explain_requests(
        fit_content_model(spark, folder), ratings, rec_requests
    )


def feature_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well each feature group's own recommendations match the histories of 100 sampled customers."""
    return calibration.group_agreement(
        fit_content_model(spark, folder), load_table(spark, folder, "ratings")
    )


def calibrated_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate the five similarity weights from feature group agreement across all customers."""
    model = fit_content_model(spark, folder)
    agreement = calibration.group_agreement(
        model, load_table(spark, folder, "ratings"), sample_size=None
    )
    return calibration.calibrate_weights(model, agreement)


def content_holdout_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall, hit rate and coverage of content-based recommendations on the holdout set."""
    return holdout.content_quality(*_build_model_and_holdout(spark, folder))


def calibration_holdout_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compare holdout metrics for the calibrated and default weights."""
    return holdout.compare_weightings(*_build_model_and_holdout(spark, folder))


def recommender_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the ALS, content, hybrid and popularity recommenders on one split by hit rate, coverage and overlap."""
    return holdout.compare_recommenders(*_build_model_and_holdout(spark, folder))


def content_training_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train a content model on the combined table, save it and return five similar titles per movie."""
    combined_path = table_path(folder, "rated_movies")
    model_path = scratch_path(spark, "content_model")
    model = training.train_content(
        spark, combined_path, model_path, load_table(spark, folder, "stop_words")
    )
    return training.titled_neighbours(model, model.neighbours)


def content_reweighting_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's top ten unseen movies from a saved content model under each named weight profile."""
    model_path = scratch_path(spark, "content_model")
    training.train_content(
        spark,
        table_path(folder, "rated_movies"),
        model_path,
        load_table(spark, folder, "stop_words"),
    )
    profiles = similarity.weight_profiles(load_table(spark, folder, "weight_updates"))
    ratings = load_table(spark, folder, "rated_movies")
    return retraining.serve_profiles(
        ratings, model_path, profiles, scratch_path(spark, "profiles")
    )


def content_saved_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload a content model, then return the five titles most similar to a sampled title."""
    combined_path = table_path(folder, "rated_movies")
    model_path = scratch_path(spark, "content_model")
    training.train_content(
        spark, combined_path, model_path, load_table(spark, folder, "stop_words")
    )
    return training.content_sample(
        training.train_content(spark, combined_path, model_path, load_saved=True)
    )
