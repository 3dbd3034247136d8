"""Customer rating activity statistics.

The summaries take the output of ``count_customers_by_activity``: the number of customers per rating count. ``N``
ratings yield fewer than ``sqrt(2 N)`` distinct counts, so unpartitioned windows over it stay small at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from ratingsflow.functions.numbers import percent
from ratingsflow.runtime import partitions_for_rows


def compute_user_activity(ratings: DataFrame) -> DataFrame:
    """Count the ratings and distinct movies of each customer.

    Customer-movie pairs rarely repeat, so they are repartitioned into bounded partitions before aggregation, not after.
    """
    keys = ["customer_id", "movie_id"]
    partitioned = ratings.select(*keys).repartition(
        partitions_for_rows(ratings.sparkSession, ratings.count()), *keys
    )
    pair_counts = partitioned.groupBy(*keys).agg(count("*").alias("rows"))
    return pair_counts.groupBy("customer_id").agg(
        F.sum("rows").alias("rating_count"), count("movie_id").alias("movie_count")
    )


def count_customers_by_activity(customer_totals: DataFrame) -> DataFrame:
    """Return ``level, customers``: the number of customers whose ``rating_count`` equals ``level``."""
    return customer_totals.groupBy(col("rating_count").alias("level")).agg(
        count("*").alias("customers")
    )


def _over_all_rows(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy())


def summarize_activity(levels: DataFrame) -> DataFrame:
    """Return one row with the customer count and the min, max, mean, exact median and mode of the rating counts."""
    level = col("level")
    customers = col("customers")
    cumulative = levels.withColumns(
        {
            "through": F.sum(customers).over(Window.orderBy(level)),
            "total": _over_all_rows(F.sum(customers)),
        }
    )
    median_low = F.min(when(2 * col("through") >= col("total"), level))
    median_high = F.min(when(2 * col("through") > col("total"), level))
    return cumulative.agg(
        coalesce(F.sum(customers), lit(0)).alias("customer_count"),
        F.min(level).alias("min_count"),
        F.max(level).alias("max_count"),
        (F.sum(level * customers) / F.sum(customers)).alias("mean_count"),
        ((median_low + median_high) / 2).alias("median_count"),
        min_by(level, struct(-customers, level)).alias("mode_count"),
    )


def bin_activity(
    levels: DataFrame,
    bins: int = 10,
    log_ratio: float = 100,
    include_least: bool = False,
) -> DataFrame:
    """Count customers per activity bin, using log-scale bins when max / min activity exceeds ``log_ratio``.

    Bins exclude their lower edge, so the least active customers are omitted unless ``include_least`` is set.
    Percentages are relative to all customers.
    """
    level = col("level")
    low = col("low")
    high = col("high")
    index = col("bin_index")
    log_scale = high / low > log_ratio

    def bin_edge(step: Column) -> Column:
        geometric = low * F.pow(high / low, step / bins)
        linear = low + step * (high - low) / bins
        return F.round(when(log_scale, geometric).otherwise(linear), 6)

    includes_min = (index == 0) & (lit(include_least) | (low == high))
    in_bin = ((level > bin_edge(index)) | includes_min) & (level <= bin_edge(index + 1))
    bin_count = F.sum(when(in_bin, col("customers")).otherwise(0))
    label = concat_ws("-", floor(bin_edge(index)), floor(bin_edge(index + 1)))
    return (
        levels.withColumns(
            {"low": _over_all_rows(F.min(level)), "high": _over_all_rows(F.max(level))}
        )
        .withColumn(
            "bin_index",
            explode(sequence(lit(0), when(low < high, bins - 1).otherwise(0))),
        )
        .groupBy("bin_index", label.alias("bin_label"), log_scale.alias("log_scale"))
        .agg(
            bin_count.alias("customer_count"),
            percent(bin_count, F.sum("customers")).alias("customer_pct"),
        )
    )


def compute_rating_concentration(levels: DataFrame) -> DataFrame:
    """Compute the rating count and cumulative share per customer percentile, where percentile 1 is the most active.

    Customers at the same activity level are interchangeable, so each level is split across the percentiles it spans.
    This avoids ranking individual customers.
    """
    customers = col("customers")
    with_offsets = levels.withColumns(
        {
            "before": F.sum(customers).over(Window.orderBy(desc("level"))) - customers,
            "total": _over_all_rows(F.sum(customers)),
        }
    )
    percentiles = expr(
        "sequence(int(100 * before div total) + 1, int(100 * (before + customers - 1) div total) + 1)"
    )
    overlap_count = expr(
        "least(before + customers, (percentile * total + 99) div 100)"
        " - greatest(before, ((percentile - 1) * total + 99) div 100)"
    )
    rating_sum = F.sum("rating_count")
    return (
        with_offsets.withColumn("percentile", explode(percentiles))
        .where(overlap_count > 0)
        .groupBy("percentile")
        .agg(
            F.sum(overlap_count).alias("customer_count"),
            F.sum(overlap_count * col("level")).alias("rating_count"),
            F.min("level").alias("min_count"),
        )
        .withColumn(
            "cumulative_pct",
            percent(
                rating_sum.over(Window.orderBy("percentile")),
                _over_all_rows(rating_sum),
            ),
        )
    )
