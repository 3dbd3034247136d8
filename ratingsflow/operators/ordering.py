"""Order-dependent computations that avoid moving a whole table or a large group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from ratingsflow.runtime import materialize, shuffle_partitions

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row number in this many low bits, and the partition id above them.
_ROW_NUMBER_BITS = 33
_CHUNKS_PER_PARTITION = 4


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based ``rank``.

    Spark applies the limit within each input partition before the shuffle, which mitigates skew from hot keys.
    """
    ranked_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col("rank") <= n)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Keep the first row per key in the given order."""
    return top_n_per_key(df, keys, order_by, 1).drop("rank")


def top_n_rows(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows of the whole DataFrame, with a 1-based ``rank``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )


def with_row_index(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a 0-based global row index in the given order."""
    sorted_df = _range_partition_and_sort(df, order_by)
    local_index = col("_row").bitwiseAND((1 << _ROW_NUMBER_BITS) - 1)
    return sorted_df.withColumn(
        output_col, _partition_offset(sorted_df, lit(1)) + local_index
    ).drop("_range", "_row")


def with_rank(
    df: DataFrame, order_by: SortOrder, output_col: str = "rank"
) -> DataFrame:
    """Add a 1-based global row number in the given order, as an ``int``."""
    return with_row_index(df, order_by, output_col).withColumn(
        output_col, (col(output_col) + 1).cast("int")
    )


def with_exclusive_cumsum(
    df: DataFrame, order_by: SortOrder, weight_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column ``weight_col``, excluding the current row."""
    sorted_df = _range_partition_and_sort(df, order_by)
    window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sum = F.sum(weight_col).over(window) - col(weight_col)
    return sorted_df.withColumn(
        output_col, _partition_offset(sorted_df, col(weight_col)) + local_sum
    ).drop("_range", "_row")


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort, then checkpoint so that the sampled range boundaries cannot change."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def _partition_offset(sorted_df: DataFrame, weight: Column) -> Column:
    """Return the total weight of all preceding partitions. Collects one value per partition to the driver."""
    if sorted_df.rdd.getNumPartitions() <= 1:
        return lit(0)
    totals = dict(sorted_df.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")


def with_chunk_id(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``chunk``, a quantile bucket of ``order_col``. Chunks are similar in size even if the values have gaps."""
    num_chunks = _CHUNKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    quantiles = df.select(order_col).approxQuantile(
        order_col, [i / num_chunks for i in range(1, num_chunks)], 0.2 / num_chunks
    )
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    return Bucketizer(splits=splits, inputCol=order_col, outputCol="chunk").transform(
        df
    )


def forward_fill(
    df: DataFrame,
    group_col: str,
    order_col: str,
    marker_col: str,
    value_col: str,
    output_col: str,
    inclusive: bool = True,
) -> DataFrame:
    """Forward-fill ``value_col`` from the last marked row in each group, including the current row if ``inclusive``.

    ``order_col`` must hold unique integers. A marked row with a null value resets the fill to null. Groups are split
    into chunks, unless ``with_chunk_id`` was already applied, and the chunks are filled in parallel. The window over
    the whole group only processes one summary row per chunk.
    """
    chunk_keys = [group_col, "chunk"]
    chunked_df = df if "chunk" in df.columns else with_chunk_id(df, order_col)
    marker_position = when(col(marker_col), col(order_col))
    last_value = when(
        F.max(marker_position).isNotNull(),
        struct(max_by(value_col, marker_position).alias(value_col)),
    )
    preceding_chunks = (
        Window.partitionBy(group_col)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        chunked_df.groupBy(*chunk_keys)
        .agg(last_value.alias("_closing"))
        .select(
            *chunk_keys,
            last("_closing", ignorenulls=True)
            .over(preceding_chunks)
            .alias("_inherited"),
        )
    )
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(order_col)
    preceding_rows = chunk_window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    local_fill = last(when(col(marker_col), struct(value_col)), ignorenulls=True).over(
        preceding_rows
    )
    filled_df = chunked_df.withColumn("_own", local_fill).join(carryover_df, chunk_keys)
    return filled_df.select(
        *df.columns, coalesce("_own", "_inherited")[value_col].alias(output_col)
    )
