"""Test streaming jobs with multiple micro-batches, out-of-order events and batch replay after a restart."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ratingsflow import runtime
from ratingsflow.operators.content.model import ContentModel
from ratingsflow.queries import content, preparation_sql, streams_sql
from ratingsflow.sources import filesystem
from ratingsflow.sources.tables import (
    RATING_FEED_SCHEMA,
    SCHEMAS,
    load_table,
    table_path,
)
from ratingsflow.streaming import ingest, serving, statistics
from ratingsflow.streaming.running import Sink, read_stream
from ratingsflow.streaming.tables import StreamTable
from tests.comparison import assert_matches_sql, assert_rows
from tests.odd_rows import NOON


@pytest.fixture
def run_with_restart(spark, odd_tables, tmp_path, monkeypatch):
    """Stream a table as three files, by default failing the job right after a table commit in the second batch."""
    original_commit = StreamTable.commit

    def commit_and_fail(table, batch_id, changes):
        original_commit(table, batch_id, changes)
        raise InterruptedError

    def run(table_name, start_job, in_order=False, inject_failure=True):
        table = pq.read_table(table_path(odd_tables, table_name))
        input_dir = tmp_path / "inbox"
        row_indices = (
            np.argsort(table[0].to_numpy())
            if in_order
            else np.random.default_rng(0).permutation(len(table))
        )
        input_dir.mkdir()

        def process_available_files():
            return start_job(
                read_stream(
                    spark, str(input_dir), SCHEMAS[table_name], files_per_batch=1
                ),
                Sink(str(tmp_path / "sink")),
            ).result()

        first_indices, second_indices, third_indices = np.array_split(row_indices, 3)
        pq.write_table(table.take(first_indices), input_dir / "1.parquet")
        process_available_files()
        pq.write_table(table.take(second_indices), input_dir / "2.parquet")
        if inject_failure:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(StreamTable, "commit", commit_and_fail)
                process_available_files()
        pq.write_table(table.take(third_indices), input_dir / "3.parquet")
        return process_available_files()

    return run


def test_log_headers_carry_over_between_batches(run_with_restart, odd_tables):
    ratings_df = run_with_restart("rating_log", ingest.parse_log_lines, in_order=True)
    assert_matches_sql(ratings_df, preparation_sql.PARSED_RATING_LOG, odd_tables)


def test_feed_is_split_into_accepted_and_quarantine(
    spark, run_with_restart, odd_tables, tmp_path
):
    assert_matches_sql(
        run_with_restart("rating_feed", ingest.ingest_feed, inject_failure=False),
        streams_sql.EVENT_STATUSES,
        odd_tables,
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "sink/accepted")).select("status").distinct(),
        [("accepted",)],
    )


def test_late_events_do_not_overwrite_newer_ratings(run_with_restart, odd_tables):
    assert_matches_sql(
        run_with_restart("rating_feed", ingest.track_latest_ratings),
        streams_sql.LATEST_LIVE_RATINGS,
        odd_tables,
    )


def test_late_events_update_daily_counts(run_with_restart, odd_tables):
    assert_matches_sql(
        run_with_restart("rating_feed", statistics.track_daily_counts),
        streams_sql.DAILY_RATING_COUNTS,
        odd_tables,
    )


def test_movie_statistics_count_historical_ratings_once(
    spark, run_with_restart, odd_tables
):
    history_df = load_table(spark, odd_tables, "ratings")
    stats_df = run_with_restart(
        "rating_feed",
        lambda feed_df, sink: statistics.track_movie_statistics(
            feed_df, history_df, sink
        ),
    )
    assert_matches_sql(stats_df, streams_sql.LIVE_MOVIE_STATS, odd_tables)


def test_genre_statistics_accumulate_across_batches(
    spark, run_with_restart, odd_tables
):
    movies_df = load_table(spark, odd_tables, "movies")
    stats_df = run_with_restart(
        "rating_feed",
        lambda feed_df, sink: statistics.track_genre_statistics(
            feed_df, movies_df, sink
        ),
    )
    assert_matches_sql(stats_df, streams_sql.LIVE_GENRE_STATS, odd_tables)


def test_recommendations_use_full_rating_history(spark, run_with_restart, odd_tables):
    model = content.fit_content_model(spark, odd_tables)
    history_df = load_table(spark, odd_tables, "ratings")
    recommendations_df = run_with_restart(
        "rating_feed",
        lambda feed_df, sink: serving.refresh_recommendations(
            feed_df, model, history_df, sink
        ),
    )
    assert_matches_sql(
        recommendations_df, streams_sql.LIVE_CONTENT_RECOMMENDATIONS, odd_tables
    )


def test_each_request_gets_exactly_one_reply(spark, run_with_restart, odd_tables):
    model = content.fit_content_model(spark, odd_tables)
    history_df = load_table(spark, odd_tables, "ratings")
    replies_df = run_with_restart(
        "rec_requests",
        lambda requests_df, sink: serving.serve_requests(
            requests_df, model, history_df, sink
        ),
    )
    assert_matches_sql(replies_df, streams_sql.REQUEST_REPLIES, odd_tables)


def test_recommendations_are_removed_when_customer_has_rated_all_movies(
    spark, odd_tables, tmp_path
):
    model = ContentModel.fit(
        load_table(spark, odd_tables, "movies").where("movie_id IN (70000, 70001)")
    )
    empty_history_df = load_table(spark, odd_tables, "ratings").limit(0)
    input_dir = str(tmp_path / "inbox")
    for movie_id, expected in ((70_000, [(1, 1, 70_001)]), (70_001, [])):
        spark.createDataFrame(
            [(movie_id, movie_id, 1, 5, NOON, NOON)], RATING_FEED_SCHEMA
        ).write.mode("append").parquet(input_dir)
        job = serving.refresh_recommendations(
            read_stream(spark, input_dir, RATING_FEED_SCHEMA),
            model,
            empty_history_df,
            Sink(str(tmp_path / "sink")),
        )
        assert_rows(job.result().drop("score"), expected)


def test_scratch_space_does_not_grow_across_batches(
    spark, small_tables, tmp_path, monkeypatch
):
    model = content.fit_content_model(spark, small_tables)
    history_df = load_table(spark, small_tables, "ratings")
    load_table(spark, small_tables, "rec_requests").repartition(3).write.parquet(
        str(tmp_path / "inbox")
    )
    dir_counts = []
    original_commit = StreamTable.commit
    scratch_dir = str(tmp_path / "scratch")
    monkeypatch.setattr(runtime, "shared_folder", lambda _: scratch_dir)

    def count_dirs_and_commit(*args):
        root_dirs = scratch_dir, spark.sparkContext.getCheckpointDir()
        dir_counts.append(
            sum(len(filesystem.glob(spark, root_dir, "*")) for root_dir in root_dirs)
        )
        original_commit(*args)

    monkeypatch.setattr(StreamTable, "commit", count_dirs_and_commit)
    requests_df = read_stream(
        spark, str(tmp_path / "inbox"), SCHEMAS["rec_requests"], files_per_batch=1
    )
    serving.serve_requests(
        requests_df, model, history_df, Sink(str(tmp_path / "sink"))
    ).result()
    assert len(dir_counts) == 3 and dir_counts[1] == dir_counts[2]


def test_read_stream_raises_on_missing_input_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_stream(spark, str(tmp_path / "typo"), RATING_FEED_SCHEMA)


def test_compaction_keeps_earlier_versions_readable(spark, tmp_path):
    table = StreamTable(
        spark,
        str(tmp_path),
        "total bigint",
        lambda df: df.agg(F.sum("total").alias("total")),
        fan_in=2,
    )
    assert table.read().count() == 0
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.commit(
            batch_id,
            lambda: spark.range(1).select(
                lit(10**batch_id).cast("bigint").alias("total")
            ),
        )
    assert [
        table.read(before_batch_id).first().total for before_batch_id in (1, 3, None)
    ] == [1, 111, 11_111]
    assert len({Path(file_path).parent for file_path in table.read().inputFiles()}) == 2
    assert len(table.superseded(5)) == 6
