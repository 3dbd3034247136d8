"""Readers for a raw data delivery: the title list, details export, rating logs and logged genre replies.

Jobs accept either the original files or tables with one row per line. Each input is read lazily,
so a job that reuses a stored result never accesses it.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ratingsflow.runtime import create_small_df
from ratingsflow.sources import filesystem, storage, tables
from ratingsflow.sources.details import parse_details, read_details
from ratingsflow.sources.text_lines import read_numbered_lines
from ratingsflow.sources.titles import read_title_lines


class RawDelivery(Protocol):
    spark: SparkSession

    def title_lines(self) -> DataFrame: ...

    def details(self) -> DataFrame: ...

    def genre_replies(self) -> DataFrame: ...

    def rating_lines(self) -> DataFrame: ...


@dataclass(frozen=True)
class RawFiles:
    """A delivery of original files in one directory. Names may be glob patterns; the Parquet replies table is optional."""

    spark: SparkSession
    folder: str
    titles_name: str = "titles.csv"
    details_name: str = "details.csv"
    ratings_name: str = "ratings*.txt"
    replies_name: str = "genre_replies.parquet"

    def title_lines(self) -> DataFrame:
        return read_title_lines(self.spark, self._files(self.titles_name))

    def details(self) -> DataFrame:
        return read_details(self.spark, self._files(self.details_name))

    def genre_replies(self) -> DataFrame:
        if not filesystem.glob(self.spark, self.folder, self.replies_name):
            return create_small_df(self.spark, [], tables.GENRE_REPLIES_SCHEMA)
        return storage.read_table(
            self.spark,
            f"{self.folder}/{self.replies_name}",
            tables.GENRE_REPLIES_SCHEMA,
        )

    def rating_lines(self) -> DataFrame:
        return read_numbered_lines(self.spark, self._files(self.ratings_name))

    def _files(self, pattern: str) -> list[str]:
        if paths := filesystem.glob(self.spark, self.folder, pattern):
            return paths
        raise FileNotFoundError(f"The delivery at {self.folder} has no file {pattern}")


@dataclass(frozen=True)
class RawTables:
    """A delivery that has already landed as Parquet tables of numbered lines and records."""

    spark: SparkSession
    folder: str

    def title_lines(self) -> DataFrame:
        return tables.load_table(self.spark, self.folder, "title_lines")

    def details(self) -> DataFrame:
        return parse_details(
            tables.load_table(self.spark, self.folder, "detail_records")
        )

    def genre_replies(self) -> DataFrame:
        return tables.load_table(self.spark, self.folder, "genre_replies")

    def rating_lines(self) -> DataFrame:
        return tables.load_table(self.spark, self.folder, "rating_log")
