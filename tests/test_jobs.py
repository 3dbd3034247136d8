"""Tests for batch job outputs, reported metrics, idempotency and failure recovery."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from ratingsflow import cli
from ratingsflow.operators.events import filter_valid_events
from ratingsflow.plans import maintenance, preparation
from ratingsflow.queries import catalog_sql, preparation_sql, ratings_sql
from ratingsflow.sources import filesystem, storage
from ratingsflow.sources.delivery import RawFiles, RawTables
from ratingsflow.sources.details import CATALOG_FIELDS
from ratingsflow.sources.tables import load_table, table_path
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_rows,
)


def inject_failure_before_commit(monkeypatch, path_substring):
    """Make a job fail between writing and committing any output whose path contains ``path_substring``."""
    original_commit = filesystem.mark_complete

    def fail_or_commit(spark, folder):
        if path_substring in folder:
            raise InterruptedError(folder)
        original_commit(spark, folder)

    monkeypatch.setattr(filesystem, "mark_complete", fail_or_commit)


def test_clean_catalog_reports_data_quality_metrics(spark, tmp_path):
    (tmp_path / "titles.csv").write_text(
        "1,2000,A\n2,NULL,B\n3,2000,C\n4,2000,D\n5,2000,E\n"
    )
    header = ";".join(dict.fromkeys(["title", "genres", "overview", *CATALOG_FIELDS]))
    (tmp_path / "details.csv").write_text(
        f"{header}\nA;;plot\nB;Drama;plot\nC;;plot\nD;;plot\nE;Drama\n"
    )
    replies = spark.createDataFrame(
        [(1, 2, "War"), (2, 4, "Unknown")],
        "reply_no bigint, record_no bigint, reply string",
    )
    replies.write.parquet(str(tmp_path / "genre_replies.parquet"))
    cleaned = preparation.clean_catalog(
        RawFiles(spark, str(tmp_path)), str(tmp_path / "catalog.csv")
    )
    assert_rows(cleaned.catalog.select("title", "genres"), [("A", "War"), ("D", None)])
    assert [
        cleaned.missing_before[name] for name in ("release_year", "overview", "genres")
    ] == [1, 1, 3]
    assert [
        cleaned.missing_after[name] for name in ("release_year", "overview", "genres")
    ] == [0, 0, 1]
    assert (cleaned.genres_filled, cleaned.rows_blocked) == (2, 1)


def test_missing_rating_files_raise_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no file ratings"):
        RawFiles(spark, str(tmp_path)).rating_lines()


def test_ingest_rebuilds_after_failure_then_reuses_output(
    spark, small_tables, tmp_path, monkeypatch
):
    raw = RawTables(spark, small_tables)
    path = str(tmp_path / "stored")
    catalog = spark.createDataFrame(
        connect_duckdb(small_tables)
        .sql(preparation_sql.CLEANED_CATALOG)
        .to_arrow_table()
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_commit(patch, "stored")
        preparation.ingest_ratings(raw, catalog.limit(1), path)
    built = preparation.ingest_ratings(raw, catalog, path)
    reused = preparation.ingest_ratings(
        RawTables(spark, str(tmp_path / "gone")), catalog, path
    )
    assert (built.reused, reused.reused) == (False, True)
    assert_matches_sql(reused.ratings, preparation_sql.INGESTED_RATINGS, small_tables)
    assert (
        sum(count for _, count in collect_rows(reused.kept_per_file))
        == reused.kept_total
        == reused.ratings.count()
    )


def test_malformed_log_lines_are_quarantined(spark, odd_tables, tmp_path):
    lines = load_table(spark, odd_tables, "rating_log")
    counts = preparation.audit_rating_log(lines, str(tmp_path)).where(
        "status NOT IN ('ok', 'header', 'blank')"
    )
    quarantine = storage.read_table(spark, str(tmp_path))
    assert_rows(
        quarantine.groupBy("file_name", "status").count(),
        collect_rows(counts.drop("first_line_no")),
    )
    assert quarantine.select(*lines.columns).exceptAll(lines).isEmpty()


def test_reports_write_all_tables_and_overwrite_on_rerun(
    spark, small_tables, odd_tables, tmp_path
):
    catalog_report = str(tmp_path / "catalog")
    rating_report = str(tmp_path / "ratings")
    for folder in (odd_tables, small_tables):
        cli.main(
            [
                "catalog-report",
                "--catalog",
                table_path(folder, "movies"),
                "--output",
                catalog_report,
            ]
        )
    input_args = [
        "--catalog",
        table_path(small_tables, "movies"),
        "--ratings",
        table_path(small_tables, "ratings"),
    ]
    cli.main(["rating-report", *input_args, "--output", rating_report])
    for path, part, sql in [
        (catalog_report, "column_profile", catalog_sql.COLUMN_PROFILE),
        (catalog_report, "top_genres", catalog_sql.TOP_GENRES),
        (catalog_report, "top_producers", catalog_sql.TOP_PRODUCERS),
        (catalog_report, "catalog_histograms", catalog_sql.CATALOG_HISTOGRAMS),
        (catalog_report, "catalog_densities", catalog_sql.CATALOG_DENSITIES),
        (
            catalog_report,
            "genre_popularity_density",
            catalog_sql.GENRE_POPULARITY_DENSITY,
        ),
        (catalog_report, "vote_popularity_profile", catalog_sql.VOTE_BANDS),
        (rating_report, "rating_counts_by_period", ratings_sql.RATING_COUNTS_BY_PERIOD),
        (rating_report, "rating_pivot_by_period", ratings_sql.RATING_PIVOT),
        (rating_report, "rating_summary_statistics", ratings_sql.RATING_SUMMARY),
        (rating_report, "activity_summary", ratings_sql.ACTIVITY_SUMMARY),
        (rating_report, "activity_histogram", ratings_sql.ACTIVITY_HISTOGRAM),
        (rating_report, "movie_rating_stats", ratings_sql.MOVIE_RATING_STATS),
        (rating_report, "genre_rating_stats", ratings_sql.GENRE_RATING_STATS),
        (rating_report, "genre_leaderboard", ratings_sql.GENRE_LEADERBOARD),
    ]:
        assert_matches_sql(
            storage.read_table(spark, path, part=part), sql, small_tables
        )


def test_rating_upserts_are_order_independent_and_idempotent(
    spark, odd_tables, tmp_path
):
    history = load_table(spark, odd_tables, "ratings")
    feed = load_table(spark, odd_tables, "rating_feed")
    for events in (
        feed.where("event_id % 2 = 1"),
        feed.where("event_id % 2 = 0"),
        feed.where("event_id % 3 = 0"),
    ):
        merged = maintenance.upsert_ratings(history, events, str(tmp_path))
    assert_matches_sql(merged, preparation_sql.CURRENT_RATINGS, odd_tables)


def test_single_event_upsert_rewrites_one_bucket(spark, small_tables, tmp_path):
    history = load_table(spark, small_tables, "ratings")
    feed = load_table(spark, small_tables, "rating_feed")
    path = str(tmp_path)
    initial = maintenance.upsert_ratings(history, feed.limit(0), path)
    event = filter_valid_events(feed).limit(1).withColumn("customer_id", lit(2**60))
    merged = maintenance.upsert_ratings(history, event, path)
    assert merged.count() == initial.count() + 1
    assert (
        len(initial.inputFiles()) == 8
        and len({*initial.inputFiles()} - {*merged.inputFiles()}) == 1
    )
    assert [
        Path(folder).name[:7] for folder in storage.superseded_versions(spark, path)
    ] == ["v000002"]


def test_catalog_upserts_are_atomic_and_idempotent(
    spark, odd_tables, tmp_path, monkeypatch
):
    movies = load_table(spark, odd_tables, "movies")
    updates = load_table(spark, odd_tables, "movie_updates")
    path = str(tmp_path / "stored")
    committed_rows = collect_rows(
        maintenance.upsert_catalog(movies, updates.where("update_no % 2 = 0"), path)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_commit(patch, "stored")
        maintenance.upsert_catalog(movies, updates, path)
    assert_rows(storage.read_table(spark, path).drop("update_no"), committed_rows)
    for _ in range(2):
        merged = maintenance.upsert_catalog(
            movies, updates.where("update_no % 2 = 1"), path
        )
        assert_matches_sql(merged, preparation_sql.MERGED_CATALOG, odd_tables)


def test_refresh_joins_pending_ratings_to_late_arriving_movies(
    spark, odd_tables, tmp_path
):
    ratings, movies, feed, updates = (
        load_table(spark, odd_tables, name)
        for name in ("ratings", "movies", "rating_feed", "movie_updates")
    )
    preparation.build_combined_table(ratings, movies, str(tmp_path))
    initial = storage.read_table(spark, str(tmp_path))
    appended = maintenance.refresh_combined_table(
        ratings, movies, feed, updates.limit(0), str(tmp_path)
    )
    assert {*initial.inputFiles()} < {*appended.inputFiles()}
    for events in (feed.limit(0), feed):
        refreshed = maintenance.refresh_combined_table(
            ratings, movies, events, updates, str(tmp_path)
        )
        assert_matches_sql(
            refreshed, preparation_sql.REFRESHED_COMBINED_TABLE, odd_tables
        )
