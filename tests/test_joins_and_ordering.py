"""Tests that skew-resistant operators return the same rows under every strategy and distribute hot keys."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from ratingsflow import settings
from ratingsflow.operators.joins import (
    join_lookup,
    join_many_to_many,
    measure_size_bytes,
    repeated_lookup,
)
from ratingsflow.operators.ordering import (
    forward_fill,
    with_chunk_id,
    with_row_index,
    with_exclusive_cumsum,
)
from ratingsflow.sources.rating_log import parse_rating_blocks
from tests.comparison import assert_rows, collect_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the rows have key 7 and some have a null key."""
    return spark.range(9_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 <> 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(8_000).selectExpr("id AS key", "repeat('x', 100) AS text")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df):
    sizes = [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_size_is_measured_uncompressed(lookup):
    assert 8_000 * 100 < measure_size_bytes(lookup) < 8_000 * 200


def test_small_lookup_is_broadcast_without_shuffling_facts(facts, lookup):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        join_lookup(facts, lookup, "key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_plain_join(configured, facts, lookup, how):
    with configured({settings.BROADCAST_BYTES: 200_000}):
        joined = join_lookup(facts, lookup, "key", how)
    assert "SortMergeJoin" in get_executed_plan(joined)
    assert_rows(joined, collect_rows(facts.join(lookup, "key", how)))


def test_hot_key_is_spread_across_partitions(configured, facts, lookup):
    with configured({settings.BROADCAST_BYTES: 200_000, **NO_COALESCE_CONF}):
        assert (
            largest_partition_share(join_lookup(facts.repartition(8), lookup, "key"))
            < 0.15
        )


def test_large_lookup_join_computes_expensive_facts_once(
    spark, configured, facts, lookup
):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    with configured({settings.BROADCAST_BYTES: 200_000}):
        join_lookup(facts.mapInArrow(count_rows, facts.schema), lookup, "key").collect()
    assert rows_computed.value == 9_000


def test_repeated_lookup_above_broadcast_threshold(configured, facts, lookup):
    with configured({settings.BROADCAST_BYTES: 0}), repeated_lookup(
        facts, lookup, "key"
    ) as join:
        for lookup_version in (lookup, lookup.withColumn("text", lit("changed"))):
            assert_rows(
                join(lookup_version), collect_rows(facts.join(lookup_version, "key"))
            )


def test_many_to_many_join_splits_hot_key_into_fragments(spark, configured):
    left = spark.range(100).selectExpr(
        "id AS a", "if(id < 90, 'hot', string(id)) AS key"
    )
    right = spark.range(100).selectExpr(
        "id AS b", "if(id < 80, 'hot', string(id)) AS key"
    )
    hot_key_rows = [
        (a, "hot", b, 7_200, a == b == 0) for a in range(90) for b in range(80)
    ]
    with configured({settings.JOIN_FRAGMENT_ROWS: 10, **NO_COALESCE_CONF}):
        matches = join_many_to_many(left, right, "key", "a", "b")
        assert_rows(
            matches,
            hot_key_rows
            + [(row_id, str(row_id), row_id, 1, True) for row_id in range(90, 100)],
        )
        assert largest_partition_share(matches) < 0.3


def test_row_index_and_cumsum_span_partitions(spark, configured):
    df = spark.range(2_000).selectExpr("id", "id % 7 AS weight").repartition(5)
    ids_desc = range(1_999, -1, -1)
    with configured(NO_COALESCE_CONF):
        indexed_df = with_row_index(df, [desc("id")], "position")
        cumsum_df = with_exclusive_cumsum(df, [desc("id")], "weight", "before")
    assert largest_partition_share(indexed_df) < 0.3
    assert_rows(indexed_df.drop("weight"), list(zip(ids_desc, range(2_000))))
    assert_rows(
        cumsum_df.drop("weight"),
        list(zip(ids_desc, accumulate((row_id % 7 for row_id in ids_desc), initial=0))),
    )


def test_log_with_sparse_line_numbers_is_parsed_in_balanced_chunks(spark, configured):
    text_expr = "if(id % 1000 = 0, concat(id, ':'), concat(id, ',3,2005-01-01'))"
    lines = spark.range(4_000).selectExpr(
        "id * id * 1000000 AS line_no",
        "'one' AS file_name",
        f"{text_expr} AS line_text",
    )
    assert all(
        50 < count < 200
        for _, count in collect_rows(
            with_chunk_id(lines, "line_no").groupBy("chunk").count()
        )
    )
    with configured(NO_COALESCE_CONF):
        ratings = parse_rating_blocks(lines).select("movie_id", "customer_id")
        assert largest_partition_share(ratings) < 0.35
    assert_rows(
        ratings,
        [(line // 1_000 * 1_000, line) for line in range(4_000) if line % 1_000],
    )


def test_forward_fill_spans_chunks_but_not_groups(spark):
    rows = [
        ("a", 1, False, None, None),
        ("a", 2, True, 10, 10),
        ("a", 100_000, False, None, 10),
        ("a", 200_000, False, None, 10),
        ("a", 200_001, True, None, None),
        ("a", 200_003, False, None, None),
        ("a", 900_000, False, None, None),
        ("b", 3, False, None, None),
        ("b", 200_002, True, 20, 20),
        ("b", 2**50, False, None, 20),
    ]
    df = spark.createDataFrame(
        [row[:4] for row in rows],
        "name string, place bigint, marked boolean, value int",
    )
    assert_rows(forward_fill(df, "name", "place", "marked", "value", "carried"), rows)
