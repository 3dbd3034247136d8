"""Streaming statistics over the rating feed. Every valid event is counted exactly once, however late it arrives."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    make_dt_interval,
    sqrt,
    to_date,
    try_divide,
    when,
)

from ratingsflow.functions.dates import iso_weekday
from ratingsflow.operators.collaborative.model import FactorModel, predict_ratings
from ratingsflow.operators.events import filter_valid_events
from ratingsflow.operators.genres import genre_statistics, genre_totals
from ratingsflow.operators.rating_stats import mean_stars, star_totals
from ratingsflow.sources import storage
from ratingsflow.streaming.running import RunningJob, Sink
from ratingsflow.streaming.tables import declare_table


def _aggregate_by(
    agg_func: Callable[[str], Column], *keys: str
) -> Callable[[DataFrame], DataFrame]:
    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(agg_func(name).alias(name) for name in df.columns if name not in keys)
        )

    return aggregate


_HISTORY_TOTALS = "history_totals"
_RATING_TOTALS_SCHEMA = "rating_count bigint, star_sum double, square_sum double"

_movie_totals_table = declare_table(
    "feed_totals",
    f"movie_id bigint, {_RATING_TOTALS_SCHEMA}",
    _aggregate_by(F.sum, "movie_id"),
)
_genre_totals_table = declare_table(
    "totals", f"genre string, {_RATING_TOTALS_SCHEMA}", _aggregate_by(F.sum, "genre")
)
_daily_counts_table = declare_table(
    "days",
    "rating_date date, rating int, rating_count bigint, late_count bigint",
    _aggregate_by(F.max, "rating_date", "rating"),
)
_daily_errors_table = declare_table(
    "errors",
    "received_date date, event_count bigint, scored_count bigint, baseline_squares double, model_squares double",
    _aggregate_by(F.sum, "received_date"),
)


def track_movie_statistics(
    feed: DataFrame, history: DataFrame, sink: Sink
) -> RunningJob:
    """Maintain each movie's rating count and mean, seeded with the totals of ``history`` as of the first run."""
    spark = feed.sparkSession
    events_df = filter_valid_events(feed).select("movie_id", "rating")

    def compute_totals(ratings_df: DataFrame) -> DataFrame:
        return star_totals(ratings_df, ["movie_id"])

    storage.load_or_build(
        spark, f"{sink.folder}/{_HISTORY_TOTALS}", lambda: compute_totals(history)
    )
    return sink.update(
        events_df,
        _movie_totals_table(spark, sink.folder),
        compute_totals,
        read_movie_statistics,
    )


def read_movie_statistics(spark: SparkSession, folder: str) -> DataFrame:
    feed_table = _movie_totals_table(spark, folder)
    history_totals_df = storage.read_table(
        spark, f"{folder}/{_HISTORY_TOTALS}", feed_table.schema
    ).withColumn("feed_count", lit(0))
    totals_df = feed_table.merge(
        feed_table.read()
        .withColumn("feed_count", col("rating_count"))
        .unionByName(history_totals_df)
    )
    return totals_df.select(
        "movie_id", "rating_count", "feed_count", mean_stars().alias("avg_rating")
    )


def track_genre_statistics(
    feed: DataFrame, movies: DataFrame, sink: Sink
) -> RunningJob:
    """Maintain the count, mean and spread of feed ratings per genre, pre-aggregating each batch by movie before the join."""

    def compute_totals(batch_df: DataFrame) -> DataFrame:
        return genre_totals(star_totals(batch_df, ["movie_id"]), movies)

    events_df = filter_valid_events(feed).select("movie_id", "rating")
    return sink.update(
        events_df,
        _genre_totals_table(feed.sparkSession, sink.folder),
        compute_totals,
        read_genre_statistics,
    )


def read_genre_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return genre_statistics(_genre_totals_table(spark, folder).read())


def track_daily_counts(
    feed: DataFrame, sink: Sink, late_after_hours: int = 24
) -> RunningJob:
    """Maintain counts per event date and rating value. A late event updates the date on which it was rated.

    Spark keeps the running counts in state and emits those that changed. Counts only increase, so the maximum is
    the latest value.
    """
    is_late = col("received_at") > col("rated_at") + make_dt_interval(
        hours=lit(late_after_hours)
    )
    counts_df = (
        filter_valid_events(feed)
        .groupBy(to_date("rated_at").alias("rating_date"), "rating")
        .agg(count("*").alias("rating_count"), count_if(is_late).alias("late_count"))
    )
    counts_table = _daily_counts_table(feed.sparkSession, sink.folder)
    return sink.update(
        counts_df, counts_table, lambda batch_df: batch_df, read_daily_counts
    )


def read_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    weekday = iso_weekday(col("rating_date")).alias("rating_weekday")
    return (
        _daily_counts_table(spark, folder)
        .read()
        .select("rating_date", "rating", weekday, "rating_count", "late_count")
    )


def track_model_error(feed: DataFrame, model: FactorModel, sink: Sink) -> RunningJob:
    """Maintain, per received date, the number of scored events and the errors of the model and a mean-rating baseline."""

    def sum_squared_errors(prediction: Column) -> Column:
        return F.sum(
            when(isnotnull("prediction"), F.pow(col("rating") - prediction, 2))
        )

    def compute_totals(batch_df: DataFrame) -> DataFrame:
        return (
            predict_ratings(model, batch_df, cold_start="null")
            .groupBy(to_date("received_at").alias("received_date"))
            .agg(
                count("*").alias("event_count"),
                count("prediction").alias("scored_count"),
                sum_squared_errors(lit(model.mean_rating)).alias("baseline_squares"),
                sum_squared_errors(col("prediction")).alias("model_squares"),
            )
        )

    events_df = filter_valid_events(feed).select(
        "customer_id", "movie_id", "rating", "received_at"
    )
    return sink.update(
        events_df,
        _daily_errors_table(feed.sparkSession, sink.folder),
        compute_totals,
        read_model_error,
    )


def read_model_error(spark: SparkSession, folder: str) -> DataFrame:
    def rmse(squared_error_col: str) -> Column:
        return sqrt(try_divide(squared_error_col, "scored_count"))

    rmse_columns = {
        "baseline_rmse": rmse("baseline_squares"),
        "rmse": rmse("model_squares"),
    }
    daily_errors_df = (
        _daily_errors_table(spark, folder).read().withColumns(rmse_columns)
    )
    return daily_errors_df.select(
        "received_date", "event_count", "scored_count", *rmse_columns
    )
