"""Catalogue profiling and genre imputation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsflow.operators import classifier, distributions, genres, imputation
from ratingsflow.operators.catalog import clean_numeric_columns
from ratingsflow.plans.reports import (
    CHARTED_COLUMNS,
    PRODUCER_COLUMNS,
    write_catalog_report,
)
from ratingsflow.runtime import scratch_path
from ratingsflow.sources.tables import load_table


def _load_numeric_movies(spark: SparkSession, folder: str) -> DataFrame:
    return clean_numeric_columns(load_table(spark, folder, "movies"))


def catalog_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalogue report, including all chart tables, and return missing and zero value counts per column."""
    return write_catalog_report(
        load_table(spark, folder, "movies"), scratch_path(spark, "report")
    )["column_profile"]


def genre_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct genre labels, with movie counts before and after applying the blocklist."""
    return genres.label_vocabulary(load_table(spark, folder, "movies"))


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent genres and their shares."""
    return distributions.top_labels(load_table(spark, folder, "movies"))


def top_producers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent production countries and companies, and their shares."""
    return distributions.top_values(
        load_table(spark, folder, "movies"), PRODUCER_COLUMNS, name="producer"
    )


def catalog_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return 50-bin histograms of release year, vote average, vote count and popularity."""
    return distributions.numeric_histogram(
        _load_numeric_movies(spark, folder), CHARTED_COLUMNS
    )


def catalog_densities(spark: SparkSession, folder: str) -> DataFrame:
    """Return density curves of release year, vote average, vote count and popularity."""
    return distributions.numeric_density(
        _load_numeric_movies(spark, folder), CHARTED_COLUMNS
    )


def genre_popularity_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return the popularity density for each of the ten most frequent genres."""
    return distributions.genre_density(
        _load_numeric_movies(spark, folder), "popularity"
    )


def vote_popularity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean popularity and vote count for each one-point band of vote average."""
    return distributions.summarize_vote_bands(_load_numeric_movies(spark, folder))


def genre_fill_by_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a genre for each movie that has none, using the genre centroid nearest to its overview."""
    return imputation.nearest_genre_centroid(
        load_table(spark, folder, "movies"), load_table(spark, folder, "stop_words")
    )


def genre_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold predictions of up to three genres per movie, based on its overview."""
    return classifier.classify_genres(
        load_table(spark, folder, "movies"), load_table(spark, folder, "stop_words")
    )


def genre_classifier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genre classifier's cross-validated precision and recall per genre."""
    return classifier.evaluate_classifier(
        genre_classifier(spark, folder), load_table(spark, folder, "movies")
    )


def genre_filled_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full catalogue, with null genres imputed by nearest centroid."""
    predictor = imputation.centroid_predictor(load_table(spark, folder, "stop_words"))
    return imputation.impute_labels(load_table(spark, folder, "movies"), predictor)
