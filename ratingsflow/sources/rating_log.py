"""Parse rating logs, where a ``movie_id:`` header line starts a block of ``customer_id,rating,date`` lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    split,
    when,
)

from ratingsflow.functions.dates import parse_date
from ratingsflow.functions.numbers import parse_integer
from ratingsflow.functions.text import strip
from ratingsflow.operators.events import is_valid_rating
from ratingsflow.operators.ordering import forward_fill
from ratingsflow.sources.text_lines import read_numbered_lines

PARSED_SCHEMA = "line_no bigint, file_name string, movie_id bigint, customer_id bigint, rating int, rating_date string"

_VALID_STATUSES = ("blank", "header", "ok")


def is_header() -> Column:
    return strip("line_text").endswith(":")


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line's fields and forward-fill ``movie_id`` from the preceding header.

    A malformed header leaves ``movie_id`` null for its whole block. Parsing happens before the fill, so the raw
    text is shuffled only if the caller selects it.
    """
    text = strip("line_text")
    header_id = parse_integer(text.substr(lit(1), length(text) - 1))
    parsed_df = lines_df.withColumn("fields", split(text, ",")).select(
        "line_no",
        "file_name",
        "line_text",
        is_header().alias("is_header"),
        when(is_header(), header_id).alias("header_id"),
        size("fields").alias("field_count"),
        parse_integer(get("fields", 0)).alias("customer_id"),
        parse_integer(get("fields", 1), "int").alias("rating"),
        get("fields", 2).alias("rating_date"),
    )
    return forward_fill(
        parsed_df, "file_name", "line_no", "is_header", "header_id", "movie_id"
    )


def parse_rating_blocks(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_no, file_name, line_text`` into one row per well-formed rating line under a valid header.

    A header applies until the next header in the same file. Ratings are not range-checked, dates remain strings,
    and duplicates are kept. Large files and large blocks are both spread across multiple tasks.
    """
    is_well_formed = ~col("is_header") & (col("field_count") == 3)
    return (
        _parse_lines(lines_df)
        .where(is_well_formed)
        .select(
            "line_no", "file_name", "movie_id", "customer_id", "rating", "rating_date"
        )
        .dropna(subset=["movie_id", "customer_id", "rating"])
    )


def read_rating_blocks(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Parse rating text files of any size; ``file_name`` is each file's full path."""
    return parse_rating_blocks(read_numbered_lines(spark, paths))


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``file_name, line_no, line_text, status``, with the status set by the first matching rule."""
    status = (
        when(strip("line_text") == "", "blank")
        .when(isnotnull("header_id"), "header")
        .when(col("is_header"), "bad_header")
        .when(isnull("movie_id"), "no_movie")
        .when(col("field_count") != 3, "field_count")
        .when(isnull("customer_id") | isnull("rating"), "bad_number")
        .when(~is_valid_rating(col("rating")), "out_of_range")
        .when(parse_date(col("rating_date")).isNull(), "bad_date")
        .otherwise("ok")
    )
    return _parse_lines(lines_df).select(
        "file_name", "line_no", "line_text", status.alias("status")
    )


def should_quarantine() -> Column:
    """Return a predicate that is true for classified lines that should be quarantined."""
    return ~col("status").isin(*_VALID_STATUSES)


def status_counts(classified_df: DataFrame) -> DataFrame:
    """Return the line count and first line number for each file and status."""
    return classified_df.groupBy("file_name", "status").agg(
        count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )
