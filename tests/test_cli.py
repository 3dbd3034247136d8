"""Tests that each CLI command runs its job with the inputs specified by its options."""

import pytest

from ratingsflow import cli
from ratingsflow.queries import catalog_sql, content_sql, preparation_sql, streams_sql
from ratingsflow.sources.catalog_csv import read_catalog
from ratingsflow.sources.storage import read_table
from ratingsflow.streaming import ingest, serving, statistics

TABLE_OPTIONS = {
    "catalog": "movies",
    "ratings": "ratings",
    "feed": "rating_feed",
    "updates": "movie_updates",
    "lines": "rating_log",
    "requests": "rec_requests",
    "stop-words": "stop_words",
}

CASES = {
    "clean-catalog --landed": (read_catalog, preparation_sql.CLEANED_CATALOG),
    "audit-log --landed": (
        lambda *args: read_table(*args, part="status_counts"),
        preparation_sql.LOG_STATUS_COUNTS,
    ),
    "combine": (read_table, preparation_sql.COMBINED_TABLE),
    "fill-genres --method centroid": (read_table, catalog_sql.GENRE_FILLED_CATALOG),
    "upsert-catalog": (
        lambda *args: read_table(*args).drop("update_no"),
        preparation_sql.MERGED_CATALOG,
    ),
    "recommend": (read_table, content_sql.CONTENT_RECOMMENDATIONS),
    "query --name top_genres": (read_table, catalog_sql.TOP_GENRES),
    "stream-log": (ingest.read_parsed_ratings, preparation_sql.PARSED_RATING_LOG),
    "stream-movies": (statistics.read_movie_statistics, streams_sql.LIVE_MOVIE_STATS),
    "stream-requests": (serving.read_replies, streams_sql.REQUEST_REPLIES),
}


def test_list_queries_prints_description_for_every_query(capsys):
    cli.main(["list-queries"])
    lines = capsys.readouterr().out.splitlines()
    assert "similar_movies: The ten most similar movies of every movie." in lines
    assert all(line.endswith(".") for line in lines)
