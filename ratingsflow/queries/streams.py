"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsflow.operators.collaborative.training import fit_als
from ratingsflow.queries.content import fit_content_model
from ratingsflow.runtime import scratch_path
from ratingsflow.sources import model_store
from ratingsflow.sources.tables import SCHEMAS, load_table, table_path
from ratingsflow.streaming import ingest, serving, statistics
from ratingsflow.streaming.running import Sink, read_stream


def _read_table_stream(
    spark: SparkSession, data_dir: str, name: str = "rating_feed"
) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), SCHEMAS[name])


def _create_sink(spark: SparkSession) -> Sink:
    return Sink(scratch_path(spark, "stream"))


def stream_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ratings from the rating log as its lines arrive."""
    return ingest.parse_log_lines(
        _read_table_stream(spark, data_dir, "rating_log"), _create_sink(spark)
    ).result()


def stream_rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed events and mark each as accepted or quarantined."""
    return ingest.ingest_feed(
        _read_table_stream(spark, data_dir), _create_sink(spark)
    ).result()


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feed rating for each customer and movie."""
    return ingest.track_latest_ratings(
        _read_table_stream(spark, data_dir), _create_sink(spark)
    ).result()


def stream_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per movie, across the history and the feed."""
    history = load_table(spark, data_dir, "ratings")
    return statistics.track_movie_statistics(
        _read_table_stream(spark, data_dir), history, _create_sink(spark)
    ).result()


def stream_daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed ratings per day and star value. Late events count toward their event date."""
    return statistics.track_daily_counts(
        _read_table_stream(spark, data_dir), _create_sink(spark)
    ).result()


def stream_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and standard deviation of feed ratings per genre."""
    movies = load_table(spark, data_dir, "movies")
    return statistics.track_genre_statistics(
        _read_table_stream(spark, data_dir), movies, _create_sink(spark)
    ).result()


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily prediction error of a saved ALS model on feed ratings."""
    model_path = scratch_path(spark, "factor_model")
    model_store.save_factor_model(
        fit_als(load_table(spark, data_dir, "ratings")), model_path
    )
    model = model_store.load_factor_model(spark, model_path)
    return statistics.track_model_error(
        _read_table_stream(spark, data_dir), model, _create_sink(spark)
    ).result()


def stream_content_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current content-based recommendations for each customer with ratings in the feed."""
    model = fit_content_model(spark, data_dir)
    history = load_table(spark, data_dir, "ratings")
    return serving.refresh_recommendations(
        _read_table_stream(spark, data_dir), model, history, _create_sink(spark)
    ).result()


def stream_request_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per recommendation request, using a saved content model."""
    model_path = scratch_path(spark, "content_model")
    model_store.save_content_model(fit_content_model(spark, data_dir), model_path)
    model = model_store.load_content_model(spark, model_path)
    history = load_table(spark, data_dir, "ratings")
    return serving.serve_requests(
        _read_table_stream(spark, data_dir, "rec_requests"),
        model,
        history,
        _create_sink(spark),
    ).result()
