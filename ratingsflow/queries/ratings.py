"""Analytical queries over the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsflow.operators import (
    activity,
    catalog,
    genres,
    profiling,
    rating_stats,
    sketches,
)
from ratingsflow.plans.reports import write_rating_report
from ratingsflow.runtime import materialize, scratch_path
from ratingsflow.sources.tables import load_table


def _load_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_stats.star_totals(
        load_table(spark, data_dir, "ratings"), ["movie_id"]
    )


def _load_activity_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.count_customers_by_activity(
        rating_stats.star_totals(
            load_table(spark, data_dir, "ratings"), ["customer_id"]
        )
    )


def rating_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the period, customer, movie and genre reports, and return the rating counts by calendar period."""
    report = write_rating_report(
        load_table(spark, data_dir, "ratings"),
        load_table(spark, data_dir, "movies"),
        scratch_path(spark, "report"),
    )
    return report["rating_counts_by_period"]


def rating_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, mean, standard deviation, min, max and exact quartiles of each rating column."""
    return rating_stats.describe_ratings(load_table(spark, data_dir, "ratings"))


def rating_pivot_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot rating counts by star value for each year, month, weekday and day type."""
    daily_counts = rating_stats.daily_counts(load_table(spark, data_dir, "ratings"))
    return rating_stats.rating_pivot(rating_stats.rating_counts_by_period(daily_counts))


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings and distinct rated movies per customer."""
    return activity.compute_user_activity(load_table(spark, data_dir, "ratings"))


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and the min, max, mean, median and mode of ratings per customer."""
    return activity.summarize_activity(_load_activity_levels(spark, data_dir))


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of ratings per customer, with ten logarithmic or linear bins."""
    return activity.bin_activity(_load_activity_levels(spark, data_dir))


def activity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of ratings by customer percentile, starting with the most active."""
    return activity.compute_rating_concentration(_load_activity_levels(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per movie."""
    return rating_stats.item_rating_stats(_load_movie_totals(spark, data_dir))


def popularity_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations between popularity, votes and customer ratings."""
    return rating_stats.popularity_correlations(
        _load_movie_totals(spark, data_dir), load_table(spark, data_dir, "movies")
    )


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and standard deviation of ratings per genre."""
    return genres.most_rated_genres(
        _load_movie_totals(spark, data_dir), load_table(spark, data_dir, "movies")
    )


def genre_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres with over 1,000 ratings by mean rating, and include the overall mean."""
    return genres.best_rated_genres(
        materialize(_load_movie_totals(spark, data_dir)),
        load_table(spark, data_dir, "movies"),
    )


def genre_trends_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, share, year-over-year growth and mean rating per genre and year."""
    return genres.genre_trends(
        load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "movies")
    )


def catalog_rating_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated movies missing from the catalog, and catalog movies with no ratings."""
    return catalog.find_unmatched_movies(
        load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "movies")
    )


def combined_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and missing values in each column of the combined table."""
    return profiling.null_counts(load_table(spark, data_dir, "rated_movies"))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers who rated each genre, per year and overall."""
    return sketches.estimate_distinct_raters(
        load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "movies")
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of ratings per customer and per movie, including extreme tail quantiles."""
    return sketches.activity_quantiles(load_table(spark, data_dir, "ratings"))


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 movies per year by estimated rating count."""
    return sketches.most_rated_by_year(load_table(spark, data_dir, "ratings"))
