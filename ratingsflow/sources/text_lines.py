"""Read text files with line numbers, for formats where line order matters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from ratingsflow.operators.joins import join_lookup
from ratingsflow.operators.ordering import with_exclusive_cumsum
from ratingsflow.runtime import materialize


def read_numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return ``line_no, file_name, line_text, starts_file`` per line, numbered from 1 across all files in name order.

    Files are read in parallel splits. A line's number is its position within its split plus the line count of all
    earlier splits. The scan is checkpointed because a rescan could produce different splits.
    """
    lines_df = materialize(
        spark.read.text(
            paths if isinstance(paths, str) else list(paths), lineSep="\n"
        ).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("row"),
            col("value").alias("line_text"),
        )
    )
    split_key = ["file_name", "split_start"]
    splits_df = lines_df.groupBy(*split_key).agg(
        count("*").alias("lines"), F.min("row").alias("first_row")
    )
    index_in_split = col("row") - col("first_row")
    offsets_df = with_exclusive_cumsum(splits_df, split_key, "lines", "lines_before")
    return join_lookup(lines_df, offsets_df, split_key, rescan=True).select(
        (col("lines_before") + index_in_split + 1).alias("line_no"),
        "file_name",
        "line_text",
        ((col("split_start") == 0) & (index_in_split == 0)).alias("starts_file"),
    )
