"""Parse title files: headerless Latin-1 lines of ``movie_id,release_year,title`` with unquoted commas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, decode, get, isnotnull, split

from ratingsflow.functions.numbers import parse_integer
from ratingsflow.functions.text import empty_to_null, strip
from ratingsflow.sources.text_lines import read_numbered_lines

LATIN_1 = "ISO-8859-1"


def parse_titles(lines_df: DataFrame, encoding: str = LATIN_1) -> DataFrame:
    """Parse ``line_no, line_bytes`` into ``line_no, movie_id, release_year, title``.

    Only the first two commas are delimiters, so titles may contain commas. Lines without a valid id are dropped;
    an unparseable year or an empty title becomes null.
    """
    fields_df = lines_df.select(
        "line_no", split(strip(decode("line_bytes", encoding)), ",", 3).alias("fields")
    )
    return fields_df.select(
        "line_no",
        parse_integer(get("fields", 0)).alias("movie_id"),
        parse_integer(get("fields", 1), "int").alias("release_year"),
        empty_to_null(get("fields", 2)).alias("title"),
    ).where(isnotnull("movie_id"))


def read_title_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read title files as ``line_no, line_bytes``. Spark's text source passes non-UTF-8 bytes through unchanged."""
    return read_numbered_lines(spark, paths).select(
        "line_no", col("line_text").cast("binary").alias("line_bytes")
    )


def read_titles(
    spark: SparkSession, paths: str | Sequence[str], encoding: str = LATIN_1
) -> DataFrame:
    return parse_titles(read_title_lines(spark, paths), encoding)
