"""Incremental table maintenance. Jobs are idempotent and atomic: an interrupted run leaves the old or the new table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, to_date, when

from ratingsflow.functions.dates import calendar_columns
from ratingsflow.operators import upserts
from ratingsflow.operators.catalog import (
    RATING_COLUMNS,
    YearBins,
    add_calendar_features,
    combine_ratings,
    prepare_catalog,
)
from ratingsflow.operators.events import filter_valid_events
from ratingsflow.operators.joins import join_lookup
from ratingsflow.runtime import parallel_map, materialize, stage
from ratingsflow.sources import filesystem, storage, tables
from ratingsflow.sources.buckets import Buckets

# State stored with a refreshed combined table: its catalogue, applied event ids, and ratings with no matching movie yet.
_CATALOG, _APPLIED, _WAITING = _REFRESH_STATE = (
    "catalog",
    "applied_events",
    "waiting_ratings",
)


def upsert_ratings(history: DataFrame, feed: DataFrame, table_path: str) -> DataFrame:
    """Upsert the feed into the current ratings table, initializing the table from ``history`` if it does not exist.

    Only the buckets affected by an event are read and rewritten.
    """
    spark = feed.sparkSession
    schema = upserts.CURRENT_RATINGS_SCHEMA

    def write_version(
        candidates: DataFrame, buckets: Buckets, unchanged_paths: list[str]
    ) -> None:
        with storage.new_version(spark, table_path, unchanged_paths) as version:
            buckets.write(
                upserts.current_ratings(candidates), f"{version}/{storage.DEFAULT_PART}"
            )

    if not storage.current_version(spark, table_path):
        write_version(
            upserts.history_to_candidates(history),
            Buckets.for_rows(history, upserts.RATING_KEY),
            [],
        )
    bucket_paths = storage.list_data_paths(
        spark, storage.require_version(spark, table_path)
    )
    buckets = Buckets.of_folders(bucket_paths, upserts.RATING_KEY)
    events = stage(upserts.events_to_candidates(filter_valid_events(feed)))
    affected_paths = buckets.holding(events, bucket_paths)
    write_version(
        storage.read_data_paths(spark, affected_paths, schema).unionByName(events),
        buckets,
        sorted({*bucket_paths} - {*affected_paths}),
    )
    origin = when(isnull("event_id"), "history").otherwise("feed").alias("origin")
    return storage.read_table(spark, table_path, schema).select(
        *upserts.RATING_KEY, "rating", "rating_date", origin
    )


def upsert_catalog(
    catalog: DataFrame, updates: DataFrame, table_path: str
) -> DataFrame:
    """Upsert new and changed movies into the stored catalogue, initializing it from ``catalog`` on the first run."""
    spark = updates.sparkSession
    current_catalog = (
        storage.read_table(spark, table_path)
        if storage.current_version(spark, table_path)
        else catalog
    )
    return storage.write_table(
        upserts.merge_catalog(current_catalog, updates), table_path
    ).drop("update_no")


def refresh_combined_table(
    ratings: DataFrame,
    catalog: DataFrame,
    feed: DataFrame,
    updates: DataFrame,
    combined_path: str,
) -> DataFrame:
    """Apply new events and catalogue changes to the combined table that was built from ``ratings`` and ``catalog``.

    New ratings are written to new files, and only files that contain a changed movie are rewritten. Ratings of unknown
    movies stay pending until an update adds the movie. Release periods keep their original bin edges, so fitted
    models stay valid.
    """
    spark = feed.sparkSession
    version = storage.require_version(spark, combined_path)
    if filesystem.glob(spark, version, _APPLIED):
        current_catalog, applied_events, pending_ratings = (
            spark.read.parquet(f"{version}/{part}") for part in _REFRESH_STATE
        )
    else:
        current_catalog = catalog
        applied_events = feed.select("event_id").limit(0)
        unmatched_ratings = join_lookup(
            ratings, catalog.select("movie_id"), "movie_id", "left_anti", rescan=True
        )
        pending_ratings = add_calendar_features(unmatched_ratings)

    new_events = filter_valid_events(feed).join(
        applied_events.hint("merge"), "event_id", "left_anti"
    )
    merged_catalog, new_events = parallel_map(
        spark,
        materialize,
        [upserts.merge_catalog(current_catalog, updates), new_events],
    )
    prepared_catalog = prepare_catalog(merged_catalog, YearBins.fit(catalog))
    changed_movies = materialize(
        prepared_catalog.join(
            updates.select("movie_id").distinct(), "movie_id", "left_semi"
        )
    )
    files = storage.list_data_paths(spark, version)
    stale_files = _find_files_with_movies(changed_movies, files)
    rows_to_rewrite = storage.read_data_paths(
        spark, stale_files, tables.COMBINED_SCHEMA
    )
    incoming_ratings = (
        new_events.withColumns(calendar_columns(to_date("rated_at")))
        .select(*RATING_COLUMNS)
        .unionByName(pending_ratings)
    )
    refreshed = (
        join_lookup(
            rows_to_rewrite,
            changed_movies.select("movie_id"),
            "movie_id",
            "left_anti",
            rescan=True,
        )
        .unionByName(
            combine_ratings(rows_to_rewrite.select(*RATING_COLUMNS), changed_movies)
        )
        .unionByName(combine_ratings(incoming_ratings, prepared_catalog))
    )
    outputs = {
        storage.DEFAULT_PART: refreshed,
        _CATALOG: merged_catalog,
        _APPLIED: applied_events.unionByName(new_events.select("event_id")),
        _WAITING: join_lookup(
            incoming_ratings, merged_catalog.select("movie_id"), "movie_id", "left_anti"
        ),
    }
    storage.write_tables(
        outputs, combined_path, carried=sorted({*files} - {*stale_files})
    )
    return storage.read_table(spark, combined_path, tables.COMBINED_SCHEMA)


def _find_files_with_movies(movies: DataFrame, files: list[str]) -> list[str]:
    """Return the files that contain any of the given movies, scanning only the ``movie_id`` column."""
    movie_files = storage.read_data_paths(
        movies.sparkSession, files, "movie_id bigint"
    ).select("movie_id", "_metadata.file_name")
    matched = join_lookup(
        movie_files, movies.select("movie_id"), "movie_id", "left_semi", rescan=True
    )
    file_names = {name for (name,) in matched.select("file_name").distinct().collect()}
    return [file for file in files if file.rpartition("/")[2] in file_names]
