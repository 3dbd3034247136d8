"""Tests for filtering by customer without collecting large customer sets to the driver."""

from ratingsflow import settings
from ratingsflow.operators.history import (
    filter_by_customers,
    collect_recommendation_lists,
)
from tests.comparison import assert_rows
from tests.traffic import get_executed_plan


def test_only_small_customer_sets_are_broadcast(spark, configured):
    df = spark.range(0, 40_000, 1_000).toDF("customer_id")
    with configured({settings.BROADCAST_BYTES: 1_000_000}):
        small_df, large_df = (
            filter_by_customers(df, spark.range(count).toDF("customer_id"))
            for count in (100, 30_000)
        )
    assert "BroadcastHashJoin" in get_executed_plan(
        small_df
    ) and "Broadcast" not in get_executed_plan(large_df)
    assert_rows(small_df, [(0,)])
    assert_rows(large_df, [(customer_id,) for customer_id in range(0, 30_000, 1_000)])


def test_adds_titles_to_recommendation_lists_without_shuffle(spark, configured):
    recommendations = spark.createDataFrame(
        [(1, [3, 9, 1]), (2, [2])], "customer_id bigint, movie_ids array<bigint>"
    )
    movies = spark.createDataFrame(
        [(1, "One"), (2, None), (3, "Three")], "movie_id bigint, title string"
    )
    actual = collect_recommendation_lists(recommendations, movies, 3)
    expected = [(1, [3, 9, 1], ["Three", "One"]), (2, [2], [])]
    assert "hashpartitioning" not in get_executed_plan(actual)
    assert_rows(actual, expected)
    with configured({settings.BROADCAST_BYTES: 0}):
        assert_rows(collect_recommendation_lists(recommendations, movies, 3), expected)
