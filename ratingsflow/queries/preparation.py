"""Queries for parsing, cleaning, joining and upserting source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsflow.operators import catalog, cleaning, imputation
from ratingsflow.plans import maintenance, preparation
from ratingsflow.runtime import scratch_path
from ratingsflow.sources.catalog_csv import read_catalog_csv, write_catalog_csv
from ratingsflow.sources.delivery import RawTables
from ratingsflow.sources.rating_log import parse_rating_blocks
from ratingsflow.sources.tables import load_table, table_path
from ratingsflow.sources.titles import parse_titles


def parse_title_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the Latin-1 title list into typed rows."""
    return parse_titles(load_table(spark, folder, "title_lines"))


def parse_detail_records(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the ten fields the catalog needs from the details export, as strings."""
    return RawTables(spark, folder).details()


def detail_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the numeric fields of the details export and count the values that fail to parse."""
    return cleaning.coerce_detail_numbers(parse_detail_records(spark, folder))


def parse_rating_log(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the rating logs into rows, each tagged with the movie ID of its block."""
    return parse_rating_blocks(load_table(spark, folder, "rating_log"))


def rating_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each rating file's lines by status and write invalid lines to a quarantine table."""
    return preparation.audit_rating_log(
        load_table(spark, folder, "rating_log"), scratch_path(spark, "quarantine")
    )


def title_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return all matches between the title list and the details export, flagging those selected for the catalog."""
    return cleaning.match_titles(
        parse_title_lines(spark, folder), parse_detail_records(spark, folder)
    )


def validated_genre_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Validate an external labeller's suggestions for missing genres, keeping only known labels."""
    return imputation.validate_logged_replies(
        parse_detail_records(spark, folder), load_table(spark, folder, "genre_replies")
    )


def catalog_cleaning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the staged catalog from the raw title list and details export and write it as CSV."""
    return preparation.clean_catalog(
        RawTables(spark, folder), scratch_path(spark, "catalog")
    ).catalog


def catalog_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the cleaning outcome for each line of the title list."""
    raw_tables = RawTables(spark, folder)
    titles = parse_title_lines(spark, folder)
    candidates = cleaning.build_catalog_candidates(
        titles, raw_tables.details(), raw_tables.genre_replies()
    )
    return cleaning.audit_title_lines(raw_tables.title_lines(), titles, candidates)


def catalog_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalog to CSV and read it back."""
    csv_path = scratch_path(spark, "catalog")
    write_catalog_csv(load_table(spark, folder, "movies"), csv_path)
    return read_catalog_csv(spark, csv_path)


def catalog_preparation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the catalog for modelling by cleaning numeric columns and binning release years."""
    return preparation.prepare_staged_catalog(spark, table_path(folder, "movies"))


def rating_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the rating logs and write the ratings for movies in the cleaned catalog."""
    cleaned_catalog = catalog_cleaning_job(spark, folder)
    return preparation.ingest_ratings(
        RawTables(spark, folder), cleaned_catalog, scratch_path(spark, "ratings")
    ).ratings


def combined_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the combined table of ratings enriched with calendar features and movie columns."""
    ratings = load_table(spark, folder, "ratings")
    movies = load_table(spark, folder, "movies")
    return preparation.build_combined_table(
        ratings, movies, scratch_path(spark, "combined")
    ).rows


def raw_to_combined_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the combined table end to end from the raw data."""
    return preparation.prepare_data(
        RawTables(spark, folder), scratch_path(spark, "cleaned")
    ).rows


def item_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one catalog row per movie from the combined table."""
    return catalog.extract_items(load_table(spark, folder, "rated_movies"))


def ratings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into the rating history, keeping the latest rating per customer and movie."""
    ratings = load_table(spark, folder, "ratings")
    feed = load_table(spark, folder, "rating_feed")
    return maintenance.upsert_ratings(ratings, feed, scratch_path(spark, "ratings"))


def catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and updated movies into the catalog."""
    movies = load_table(spark, folder, "movies")
    updates = load_table(spark, folder, "movie_updates")
    return maintenance.upsert_catalog(movies, updates, scratch_path(spark, "catalog"))


def combined_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the combined table, then refresh it with the rating feed and catalog updates."""
    ratings, movies, feed, updates = (
        load_table(spark, folder, name)
        for name in ("ratings", "movies", "rating_feed", "movie_updates")
    )
    path = scratch_path(spark, "combined")
    preparation.build_combined_table(ratings, movies, path)
    return maintenance.refresh_combined_table(ratings, movies, feed, updates, path)
