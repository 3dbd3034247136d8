"""Validation and deduplication of live rating events, shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

VALID_RATINGS = range(1, 6)
ACCEPTED = "accepted"


def is_valid_rating(rating: Column) -> Column:
    return rating.between(min(VALID_RATINGS), max(VALID_RATINGS))


def event_status() -> Column:
    """Return ``accepted`` or the first validation error. Late events and unknown IDs are not errors."""
    return (
        when(isnull("movie_id"), "no_movie")
        .when(isnull("customer_id"), "no_customer")
        .when(isnull("rating") | ~is_valid_rating(col("rating")), "bad_rating")
        .when(isnull("rated_at"), "no_time")
        .otherwise(ACCEPTED)
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``. Streams use no watermark because a duplicate can arrive arbitrarily late."""
    return events.dropDuplicates(["event_id"])


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events that pass validation, with duplicates removed."""
    return deduplicate_events(events.where(event_status() == ACCEPTED))
