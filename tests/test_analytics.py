"""Tests for statistics edge cases, using hand-computed expected values, and for sketch error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ratingsflow.functions.dates import SATURDAY
from ratingsflow.operators import activity, distributions, profiling
from ratingsflow.operators.catalog import YearBins, add_calendar_features
from ratingsflow.operators.cleaning import has_blocked_genre
from ratingsflow.operators.sampling import is_training_row, sample_keys
from ratingsflow.queries import ratings, ratings_sql
from ratingsflow.sources.tables import load_table
from tests.comparison import assert_rows, connect_duckdb, collect_rows


def make_level_counts(spark, *counts):
    return (
        spark.createDataFrame([(count,) for count in counts], "level bigint")
        .groupBy("level")
        .agg(F.count("*").alias("customers"))
    )


def test_weekend_start_defaults_to_friday_and_is_configurable(spark):
    dates = spark.createDataFrame(
        [("2024-01-04",), ("2024-01-05",), ("2024-02-30",)], "rating_date string"
    )
    assert collect_rows(add_calendar_features(dates)) == [
        (1, 2024, 4, True),
        (1, 2024, 5, False),
        (None, None, None, None),
    ]
    assert [
        row.is_weekday for row in add_calendar_features(dates, SATURDAY).collect()
    ] == [True, True, None]


@pytest.mark.parametrize(
    ("years", "include_newest", "labels"),
    [
        (
            [1920, 1930, 1999, 2000],
            False,
            ["1920-1930", "1930-1940", "1990-2000", None],
        ),
        ([1920, 2000, None], True, ["1920-1930", "1990-2000", None]),
        ([2000, 2001, 2002], False, ["2000-2000", "2001-2001", None]),
        ([2001, 2001, None], False, ["2001-2001", "2001-2001", None]),
        ([None], False, [None]),
    ],
)
def test_release_year_bin_labels(spark, years, include_newest, labels):
    movies = spark.createDataFrame([(year,) for year in years], "release_year int")
    bin_label_col = YearBins.fit(movies, include_newest=include_newest).label(
        col("release_year")
    )
    assert [label for (label,) in collect_rows(movies.select(bin_label_col))] == labels


def test_blocked_genre_filter_matches_substrings_and_keeps_nulls(spark):
    movies = spark.createDataFrame(
        [("Sports",), ("UNKNOWN",), ("Drama|Transport",), ("Drama",), (None,)],
        "genres string",
    )
    assert_rows(movies.where(~has_blocked_genre()), [("Drama",), (None,)])


def test_activity_bins_exclude_least_active_customers_by_default(spark):
    def get_non_empty_bins(**options):
        return (
            activity.bin_activity(make_level_counts(spark, 1, 2, 11), **options)
            .where("customer_count > 0")
            .select("bin_label", "customer_count")
        )

    assert_rows(get_non_empty_bins(), [("1-2", 1), ("10-11", 1)])
    assert_rows(get_non_empty_bins(include_least=True), [("1-2", 2), ("10-11", 1)])


def test_activity_bins_use_log_scale_when_max_exceeds_100x_min(spark):
    assert [
        activity.bin_activity(make_level_counts(spark, 1, max_count)).first().log_scale
        for max_count in (100, 101)
    ] == [False, True]
    assert_rows(
        activity.bin_activity(make_level_counts(spark, 4, 4)),
        [(0, "4-4", False, 2, 100.0)],
    )


def test_activity_summary_handles_even_count_and_empty_input(spark):
    assert_rows(
        activity.summarize_activity(make_level_counts(spark, 1, 1, 4, 4)),
        [(4, 1, 4, 2.5, 2.5, 1)],
    )
    assert_rows(
        activity.summarize_activity(make_level_counts(spark)),
        [(0, None, None, None, None, None)],
    )


def test_rating_concentration_omits_empty_percentiles(spark):
    expected = [(1, 1, 6, 6, 60.0), (34, 1, 2, 2, 80.0), (67, 1, 2, 2, 100.0)]
    assert_rows(
        activity.compute_rating_concentration(make_level_counts(spark, 2, 2, 6)),
        expected,
    )


def test_statistics_handle_constant_and_all_null_columns(spark):
    df = spark.createDataFrame(
        [(3, None, 1), (3, None, None), (3, None, None)], "same int, none int, once int"
    )
    assert_rows(
        distributions.numeric_histogram(df, ["same", "none"]),
        [("same", 0, 3.0, 3.0, 3)],
    )
    assert_rows(distributions.numeric_density(df, df.columns), [])
    assert_rows(
        profiling.correlations(df, ["same", "once"]), [("once", "same", 1, None)]
    )
    assert_rows(
        profiling.describe_table(df, df.columns),
        [
            ("same", 3, 0, 3.0, 0.0, *[3] * 5),
            ("none", 0, 3, *[None] * 7),
            ("once", 1, 2, 1.0, None, *[1] * 5),
        ],
    )


def test_constant_column_over_many_movies_has_null_correlations(
    spark, small_tables, tmp_path
):
    load_table(spark, small_tables, "movies").withColumn(
        "vote_count", lit(7.0)
    ).write.parquet(f"{tmp_path}/movies.parquet")
    load_table(spark, small_tables, "ratings").write.parquet(
        f"{tmp_path}/ratings.parquet"
    )
    rows = ratings.popularity_rating_correlation(spark, str(tmp_path)).collect()
    assert len(rows) == 10
    assert all((row.correlation is None) == ("vote_count" in row[:2]) for row in rows)


def test_samples_are_nested_and_split_matches_train_fraction(spark):
    df = spark.range(20_000).selectExpr("id % 500 AS customer_id", "id AS movie_id")
    small_sample, large_sample = (
        sorted(
            collect_rows(sample_keys(df.repartition(size), "customer_id", size)),
            key=lambda row: row[1],
        )
        for size in (3, 9)
    )
    assert small_sample == large_sample[:3]
    assert df.where(is_training_row(0.3, seed=1)).count() == pytest.approx(
        6_000, rel=0.05
    )
    with pytest.raises(ValueError):
        is_training_row(1.5)


def test_distinct_rater_estimates_are_within_five_percent(spark, medium_tables):
    exact_counts = {
        (genre, period): count
        for genre, period, count in connect_duckdb(medium_tables)
        .sql(ratings_sql.EXACT_DISTINCT_RATERS)
        .fetchall()
    }
    estimates = {
        (genre, period): count
        for genre, period, count in collect_rows(
            ratings.approx_distinct_raters(spark, medium_tables)
        )
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact_counts.items()
    )


def test_activity_quantiles_are_within_rank_error_bound(spark, medium_tables):
    estimates = collect_rows(ratings.approx_activity_quantiles(spark, medium_tables))
    assert len(estimates) == 12
    for entity_type, permille, num_entities, estimate in estimates:
        counts = np.ravel(
            connect_duckdb(medium_tables)
            .sql(f"SELECT count(*) FROM ratings GROUP BY {entity_type}_id")
            .fetchall()
        )
        assert num_entities == len(counts)
        assert (counts < estimate).sum() <= (
            permille / 1000 + 0.0005
        ) * num_entities + 1
        assert (counts <= estimate).sum() >= (
            permille / 1000 - 0.0005
        ) * num_entities - 1
