"""Read and write the staged catalog as quoted CSV with a header, for consumers outside Spark."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructField, StructType

from ratingsflow.functions.numbers import parse_integer, parse_number
from ratingsflow.functions.text import empty_to_null
from ratingsflow.operators.cleaning import coerce_numeric
from ratingsflow.sources import filesystem, storage, tables

_COLUMNS = tables.column_names(tables.CATALOG_SCHEMA)

# Quotes are escaped by doubling, so a backslash is a literal character.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def write_catalog_csv(catalog: DataFrame, path: str) -> None:
    """Overwrite the export at ``path``. All values are quoted to preserve leading and trailing whitespace."""
    writer = catalog.select(*_COLUMNS).write.options(**_CSV_OPTIONS)
    with storage.new_version(catalog.sparkSession, path) as version_path:
        writer.csv(
            f"{version_path}/{storage.DEFAULT_PART}",
            quoteAll=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def read_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the export with all columns as strings. Empty fields are null; unquoted leading spaces are skipped.

    The column order and line ending are inferred from the header, which must be the same in every file.
    """
    resolved_path = storage.resolve_table_path(spark, path)
    header = next(
        (row.value for row in spark.read.text(resolved_path, lineSep="\n").take(1)),
        ",".join(_COLUMNS),
    )
    header_columns = next(
        csv.reader([header.removeprefix("\ufeff")], skipinitialspace=True)
    )
    if missing := [name for name in _COLUMNS if name not in header_columns]:
        raise ValueError(
            f"The catalogue at {path} lacks the columns {', '.join(missing)}"
        )
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        resolved_path,
        schema=StructType([StructField(name, StringType()) for name in header_columns]),
        lineSep="\r\n" if header.endswith("\r") else "\n",
        multiLine=True,
        ignoreLeadingWhiteSpace=True,
        enforceSchema=False,
    )
    return raw_df.select(*(empty_to_null(name).alias(name) for name in _COLUMNS))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the export and cast it to the catalog schema. Invalid numbers are null and ``popularity`` stays a string.

    Years such as ``2003.0`` are accepted, since spreadsheet and DataFrame tools write them in columns with nulls.
    """
    df = coerce_numeric(
        read_catalog_text(spark, path), ["budget", "vote_average", "vote_count"]
    )
    year = parse_number(col("release_year"))
    return df.withColumns(
        {
            "movie_id": parse_integer(col("movie_id")),
            "release_year": when(year % 1 == 0, year.try_cast("int")),
        }
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the staged catalog as CSV if the path or its files end in ``.csv``, and as Parquet otherwise."""
    if path.rstrip("/").endswith(".csv") or filesystem.glob(
        spark, storage.resolve_table_path(spark, path), "*.csv"
    ):
        return read_catalog_csv(spark, path)
    return storage.read_table(spark, path, tables.CATALOG_SCHEMA)
