"""Upsert new ratings and catalogue versions into existing rows.

Each merged row retains the columns that determine its precedence, so merges are idempotent and do not depend on
the order in which the input arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    isnull,
    lit,
    nanvl,
    struct,
    to_date,
    when,
)

from ratingsflow.functions.dates import parse_date
from ratingsflow.operators.ordering import deduplicate_by_key

CURRENT_RATINGS_SCHEMA = "customer_id bigint, movie_id bigint, rating_date date, rated_at timestamp_ntz, event_id bigint, rating int"

RATING_KEY = ["customer_id", "movie_id"]
# The highest value takes precedence and nulls sort lowest, so a dated rating overrides an undated one, and an event
# overrides a historical rating from the same day.
_PRECEDENCE = ["rating_date", "rated_at", "event_id", "rating"]


def history_to_candidates(ratings: DataFrame) -> DataFrame:
    """Convert the rating history to the input schema of ``current_ratings``."""
    return ratings.select(
        *RATING_KEY,
        parse_date(col("rating_date")).alias("rating_date"),
        lit(None).cast("timestamp_ntz").alias("rated_at"),
        lit(None).cast("bigint").alias("event_id"),
        "rating",
    )


def events_to_candidates(events: DataFrame) -> DataFrame:
    """Convert validated events to the input schema of ``current_ratings``."""
    return events.withColumn("rating_date", to_date("rated_at")).select(
        *RATING_KEY, *_PRECEDENCE
    )


def current_ratings(candidates: DataFrame) -> DataFrame:
    """Return the latest rating for each customer and movie."""
    latest = candidates.groupBy(*RATING_KEY).agg(
        F.max(struct(*_PRECEDENCE)).alias("latest")
    )
    return latest.select(*RATING_KEY, "latest.*")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the version of each movie with the highest ``update_no``."""
    return deduplicate_by_key(updates, ["movie_id"], [desc("update_no")])


def merge_catalog(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert full movie rows into the catalogue. The result includes ``update_no`` and ``change_type``.

    ``change_type`` is ``kept``, ``updated`` or ``inserted``, relative to the catalogue before its first merge.
    """
    if "change_type" not in catalog.columns:
        catalog = catalog.withColumns(
            {"change_type": lit("kept"), "update_no": lit(None).cast("bigint")}
        )
    versions = catalog.unionByName(
        get_latest_updates(updates).withColumn("change_type", lit("inserted"))
    )
    in_original_catalog = bool_or(col("change_type") != "inserted").over(
        Window.partitionBy("movie_id")
    )
    change_type = (
        when(isnull("update_no"), "kept")
        .when(in_original_catalog, "updated")
        .otherwise("inserted")
    )
    merged = get_latest_updates(versions.withColumn("change_type", change_type))
    return merged.withColumns(
        {
            name: nanvl(name, lit(None))
            for name, dtype in merged.dtypes
            if dtype == "double"
        }
    )
