"""Streaming ingestion of ratings: raw logs, the validated feed, and each customer's latest ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, to_date

from ratingsflow.operators import upserts
from ratingsflow.operators.events import ACCEPTED, event_status, deduplicate_events
from ratingsflow.operators.ordering import deduplicate_by_key
from ratingsflow.runtime import create_small_df, union_all
from ratingsflow.sources import filesystem, rating_log, tables
from ratingsflow.streaming.running import RunningJob, Sink
from ratingsflow.streaming.tables import declare_table

QUARANTINE = "quarantine"

_EVENTS_SCHEMA = "event_id bigint, movie_id bigint, customer_id bigint, rating int, rating_date date, status string"


def _last_line_per_file(lines: DataFrame) -> DataFrame:
    return deduplicate_by_key(lines, ["file_name"], [desc("line_no")])


_parsed_ratings_table = declare_table("ratings", rating_log.PARSED_SCHEMA)
_active_headers_table = declare_table(
    "open_headers", tables.RATING_LOG_SCHEMA, _last_line_per_file
)
_latest_ratings_table = declare_table(
    "latest", upserts.CURRENT_RATINGS_SCHEMA, upserts.current_ratings
)


def parse_log_lines(lines: DataFrame, sink: Sink) -> RunningJob:
    """Parse a stream of log lines and append the ratings. Each file's lines must arrive in order.

    The only state is the last header of each file, which is prepended to the next micro-batch. This allows reusing
    the parallel batch parser, whereas per-key streaming state would process each file in a single task.
    """
    spark = lines.sparkSession
    ratings_table = _parsed_ratings_table(spark, sink.folder)
    headers_table = _active_headers_table(spark, sink.folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ratings_table.commit(
            batch_id,
            lambda: rating_log.parse_rating_blocks(
                batch_df.unionByName(headers_table.read(batch_id))
            ),
        )
        headers_table.commit(
            batch_id,
            lambda: _last_line_per_file(batch_df.where(rating_log.is_header())),
        )

    return sink.for_each_batch(lines, process_batch, read_parsed_ratings)


def read_parsed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed_ratings_table(spark, folder).read()


def ingest_feed(feed: DataFrame, sink: Sink) -> RunningJob:
    """Deduplicate events and append each, with its ``status``, to the ``accepted`` or ``quarantine`` Parquet table."""
    validated_df = feed.withColumns(
        {"rating_date": to_date("rated_at"), "status": event_status()}
    )
    events_df = validated_df.select(*tables.column_names(_EVENTS_SCHEMA))
    is_accepted = col("status") == ACCEPTED
    streams = {
        ACCEPTED: deduplicate_events(events_df.where(is_accepted)),
        QUARANTINE: deduplicate_events(events_df.where(~is_accepted)),
    }
    return sink.append(streams, read_ingested_events)


def read_ingested_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of accepted and quarantined events."""
    committed_tables = [
        name
        for name in (ACCEPTED, QUARANTINE)
        if filesystem.glob(spark, folder, f"{name}/_spark_metadata/[0-9]*")
    ]
    event_dfs = (
        spark.read.schema(_EVENTS_SCHEMA).parquet(f"{folder}/{name}")
        for name in committed_tables
    )
    return union_all([create_small_df(spark, [], _EVENTS_SCHEMA), *event_dfs])


def track_latest_ratings(feed: DataFrame, sink: Sink) -> RunningJob:
    """Upsert each customer's latest rating of each movie, by event time.

    The upsert is idempotent for redelivered events, so this stream needs no deduplication state.
    """
    latest_table = _latest_ratings_table(feed.sparkSession, sink.folder)
    candidates_df = upserts.events_to_candidates(feed.where(event_status() == ACCEPTED))
    return sink.update(
        candidates_df, latest_table, upserts.current_ratings, read_latest_ratings
    )


def read_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _latest_ratings_table(spark, folder)
        .read()
        .select("customer_id", "movie_id", "event_id", "rating", "rating_date")
    )
