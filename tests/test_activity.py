"""Tests for counting ratings per customer with bounded task sizes."""

from ratingsflow import settings
from ratingsflow.operators.activity import compute_user_activity
from tests.comparison import assert_rows
from tests.traffic import get_executed_plan


def test_repartitions_by_rating_count_before_aggregating(spark, configured):
    ratings = spark.range(0, 3_000, numPartitions=1).selectExpr(
        "id % 3 AS customer_id", "id % 300 AS movie_id"
    )
    with configured({settings.TASK_ROWS: 10}):
        counts = compute_user_activity(ratings)
    post_shuffle_plan, exchange, pre_shuffle_plan = get_executed_plan(counts).partition(
        ", 300), REPARTITION_BY_NUM"
    )
    assert (
        exchange
        and "HashAggregate" in post_shuffle_plan
        and "HashAggregate" not in pre_shuffle_plan
    )
    assert_rows(counts, [(customer_id, 1_000, 100) for customer_id in range(3)])
