"""Streaming jobs that serve content-based recommendations from a fitted model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, desc, inline, lit, sequence, size

from ratingsflow.operators.catalog import filter_catalog_ratings
from ratingsflow.operators.content.model import ContentModel
from ratingsflow.operators.content.personal import recommend_by_content
from ratingsflow.operators.content.requests import reply_to_requests
from ratingsflow.operators.events import ACCEPTED, event_status
from ratingsflow.operators.history import filter_by_customers, get_rated_pairs
from ratingsflow.operators.ordering import deduplicate_by_key
from ratingsflow.runtime import materialize, scratch_path
from ratingsflow.sources import storage
from ratingsflow.sources.buckets import Buckets
from ratingsflow.streaming.running import RunningJob, Sink
from ratingsflow.streaming.tables import declare_table

_RATED_PAIRS_SCHEMA = "customer_id bigint, movie_id bigint"
_ENTRIES_TYPE = "array<struct<rank: int, movie_id: bigint, score: double>>"
_RECOMMENDATIONS_SCHEMA = (
    f"customer_id bigint, batch_id bigint, entries {_ENTRIES_TYPE}"
)
_REPLIES_SCHEMA = "request_id bigint, basis string, movie_ids array<bigint>"


def _get_latest_recommendations(lists: DataFrame) -> DataFrame:
    return deduplicate_by_key(lists, ["customer_id"], [desc("batch_id")])


_live_ratings_table = declare_table("rated", _RATED_PAIRS_SCHEMA)
_recommendations_table = declare_table(
    "lists", _RECOMMENDATIONS_SCHEMA, _get_latest_recommendations
)
_replies_table = declare_table("replies", _REPLIES_SCHEMA)


def _build_history_lookup(history: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Bucket the history by customer once, and return a function that reads only the given customers' buckets."""
    spark = history.sparkSession
    folder = scratch_path(history.sparkSession, "histories")
    buckets = Buckets.for_rows(history, ["customer_id"])
    buckets.write(get_rated_pairs(history), f"{folder}/{storage.DEFAULT_PART}")
    bucket_paths = storage.list_data_paths(spark, folder)
    return lambda customers_df: storage.read_data_paths(
        spark, buckets.holding(customers_df, bucket_paths), _RATED_PAIRS_SCHEMA
    )


def refresh_recommendations(
    feed: DataFrame,
    model: ContentModel,
    history: DataFrame,
    sink: Sink,
    top_n: int = 10,
) -> RunningJob:
    """Recompute recommendations for each customer who rates a catalog movie, using both the history and the feed.

    A customer's rated movies are treated as a set, so duplicate events have no effect. A customer who has rated
    every movie gets an empty list, which replaces their previous one.
    """
    spark = feed.sparkSession
    ratings_table = _live_ratings_table(spark, sink.folder)
    recs_table = _recommendations_table(spark, sink.folder)
    lookup_history = _build_history_lookup(
        filter_catalog_ratings(history, model.movies)
    )

    def compute_recommendations(rated_pairs_df: DataFrame, batch_id: int) -> DataFrame:
        affected_customers_df = materialize(
            rated_pairs_df.select("customer_id").distinct()
        )
        all_pairs_df = ratings_table.read(batch_id + 1).unionByName(
            lookup_history(affected_customers_df)
        )
        recs_df = recommend_by_content(
            model,
            filter_by_customers(all_pairs_df, affected_customers_df),
            top_n,
            whole=True,
        )
        entries = arrays_zip(
            sequence(lit(1), size("scores")), "movie_ids", "scores"
        ).cast(_ENTRIES_TYPE)
        joined_df = affected_customers_df.join(
            recs_df.hint("merge"), "customer_id", "left"
        )
        return joined_df.select(
            "customer_id",
            lit(batch_id).cast("bigint").alias("batch_id"),
            entries.alias("entries"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rated_pairs_df = get_rated_pairs(filter_catalog_ratings(batch_df, model.movies))
        ratings_table.commit(batch_id, lambda: rated_pairs_df)
        recs_table.commit(
            batch_id, lambda: compute_recommendations(rated_pairs_df, batch_id)
        )

    events_df = feed.where(event_status() == ACCEPTED).select("customer_id", "movie_id")
    return sink.for_each_batch(events_df, process_batch, read_recommendations)


def read_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _recommendations_table(spark, folder)
        .read()
        .select("customer_id", inline("entries"))
    )


def serve_requests(
    requests: DataFrame, model: ContentModel, history: DataFrame, sink: Sink
) -> RunningJob:
    """Append exactly one reply per request, based on its title, falling back to its customer, then to an empty reply."""
    replies_table = _replies_table(requests.sparkSession, sink.folder)
    lookup_history = _build_history_lookup(
        filter_catalog_ratings(history, model.movies)
    )
    return sink.update(
        requests,
        replies_table,
        lambda batch_df: reply_to_requests(model, lookup_history(batch_df), batch_df),
        read_replies,
    )


def read_replies(spark: SparkSession, folder: str) -> DataFrame:
    return _replies_table(spark, folder).read()
