"""Explicit schemas for the input tables, so that jobs skip schema inference and the footer reads it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_SCHEMA = (
    "movie_id bigint, release_year int, title string, genres string, budget double, popularity string, "
    "production_companies string, production_countries string, vote_average double, vote_count double, "
    "overview string"
)
RATINGS_SCHEMA = "movie_id bigint, customer_id bigint, rating int, rating_date string"
COMBINED_SCHEMA = (
    "movie_id bigint, customer_id bigint, rating int, rating_month int, rating_year int, rating_weekday int, "
    "is_weekday boolean, title string, genres string, overview string, popularity double, vote_average double, "
    "vote_count double, release_year_bins string"
)
GENRE_REPLIES_SCHEMA = "reply_no bigint, record_no bigint, reply string"
RATING_LOG_SCHEMA = "line_no bigint, file_name string, line_text string"
RATING_FEED_SCHEMA = (
    "event_id bigint, movie_id bigint, customer_id bigint, rating int, rated_at timestamp_ntz, "
    "received_at timestamp_ntz"
)
REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp_ntz, customer_id bigint, title string, top_n int"
STOP_WORDS_SCHEMA = "word string"

SCHEMAS = {
    "title_lines": "line_no bigint, line_bytes binary",
    "detail_records": "record_no bigint, record_text string",
    "genre_replies": GENRE_REPLIES_SCHEMA,
    "rating_log": RATING_LOG_SCHEMA,
    "movies": CATALOG_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "rating_feed": RATING_FEED_SCHEMA,
    "movie_updates": f"update_no bigint, {CATALOG_SCHEMA}",
    "rec_requests": REQUESTS_SCHEMA,
    "weight_updates": "update_no bigint, profile_name string, feature_group string, weight double",
    "stop_words": STOP_WORDS_SCHEMA,
    "rated_movies": COMBINED_SCHEMA,
}


def column_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
