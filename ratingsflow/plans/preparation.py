"""Data preparation pipeline that turns a raw delivery into the combined table used by both recommenders."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from ratingsflow.operators import cleaning
from ratingsflow.operators.catalog import (
    add_calendar_features,
    combine_ratings,
    filter_catalog_ratings,
    prepare_catalog,
)
from ratingsflow.runtime import materialize, stage
from ratingsflow.sources import rating_log, storage, tables
from ratingsflow.sources.catalog_csv import (
    read_catalog,
    read_catalog_csv,
    write_catalog_csv,
)
from ratingsflow.sources.delivery import RawDelivery
from ratingsflow.sources.titles import parse_titles

logger = logging.getLogger(__name__)

KEPT_PER_FILE = "kept_per_file"
STATUS_COUNTS = "status_counts"


@dataclass(frozen=True)
class CleanedFolder:
    """Output paths of the data preparation pipeline."""

    folder: str

    @property
    def catalog(self) -> str:
        return f"{self.folder}/catalog.csv"

    @property
    def ratings(self) -> str:
        return f"{self.folder}/ratings"

    @property
    def combined(self) -> str:
        return f"{self.folder}/combined"


@dataclass(frozen=True)
class CleanedCatalog:
    """The staged catalogue as read back from storage, with cleaning statistics for the matched titles."""

    catalog: DataFrame
    missing_before: dict[str, int]
    missing_after: dict[str, int]
    genres_filled: int
    rows_blocked: int


@dataclass(frozen=True)
class IngestedRatings:
    """The stored ratings, with counts per source file as ``file_name, rating_count``."""

    ratings: DataFrame
    kept_per_file: DataFrame
    kept_total: int
    reused: bool


@dataclass(frozen=True)
class CombinedTable:
    rows: DataFrame
    row_count: int
    null_genre_rows: int


def clean_catalog(raw: RawDelivery, catalog_path: str) -> CleanedCatalog:
    """Join titles to details, drop incomplete movies, impute genres, remove blocked movies, and stage the rest as CSV."""
    candidates = materialize(
        cleaning.build_catalog_candidates(
            parse_titles(raw.title_lines()), raw.details(), raw.genre_replies()
        )
    )
    is_kept, is_blocked = (
        col("outcome") == outcome for outcome in (cleaning.KEPT, cleaning.BLOCKED)
    )
    write_catalog_csv(candidates.where(is_kept), catalog_path)

    def count_by_column(is_missing: Callable[[str], Column]) -> Column:
        return struct(
            *(
                count_if(is_missing(name)).alias(name)
                for name in tables.column_names(tables.CATALOG_SCHEMA)
            )
        )

    missing_before, missing_after, num_filled, num_blocked = candidates.agg(
        count_by_column(
            lambda name: isnull(name) | (col("genres_filled") & lit(name == "genres"))
        ),
        count_by_column(lambda name: isnull(name) & is_kept),
        count_if(col("genres_filled") & (is_kept | is_blocked)),
        count_if(is_blocked),
    ).first()
    logger.info("Missing values before cleaning: %s", missing_before.asDict())
    logger.info("Missing values after cleaning: %s", missing_after.asDict())
    logger.info(
        "Filled the genres of %d movies and blocked %d", num_filled, num_blocked
    )
    return CleanedCatalog(
        read_catalog_csv(raw.spark, catalog_path),
        missing_before.asDict(),
        missing_after.asDict(),
        num_filled,
        num_blocked,
    )


def prepare_staged_catalog(spark: SparkSession, catalog_path: str) -> DataFrame:
    """Read the staged catalogue from CSV or Parquet and prepare it for modelling."""
    return prepare_catalog(read_catalog(spark, catalog_path))


def ingest_ratings(
    raw: RawDelivery, catalog: DataFrame, ratings_path: str, rebuild: bool = False
) -> IngestedRatings:
    """Parse the rating logs and write the ratings of movies that are in the catalogue.

    Parsing is the most expensive step, so an existing complete table is reused unless ``rebuild`` is set.
    """
    spark = raw.spark
    reused = not rebuild and storage.current_version(spark, ratings_path) is not None
    if not reused:
        catalog_ratings = filter_catalog_ratings(
            rating_log.parse_rating_blocks(raw.rating_lines()), catalog
        )
        with storage.new_version(spark, ratings_path) as version:
            stored_ratings = storage.write_part(
                catalog_ratings.drop("line_no"), version
            )
            counts = stored_ratings.groupBy("file_name").agg(
                count("*").alias("rating_count")
            )
            storage.write_part(counts, version, KEPT_PER_FILE)
    counts_per_file = storage.read_table(
        spark, ratings_path, "file_name string, rating_count bigint", KEPT_PER_FILE
    )
    total = counts_per_file.agg(F.sum("rating_count")).first()[0] or 0
    action = "Reusing" if reused else "Stored"
    logger.info(
        "%s %d ratings at %s; the part %s counts them by file",
        action,
        total,
        ratings_path,
        KEPT_PER_FILE,
    )
    return IngestedRatings(
        storage.read_table(spark, ratings_path, tables.RATINGS_SCHEMA),
        counts_per_file,
        total,
        reused,
    )


def audit_rating_log(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine the invalid lines of a delivery with their status, and return line counts by file and status."""
    is_invalid = rating_log.should_quarantine()
    classified = stage(
        rating_log.classify_lines(lines).withColumn(
            "line_text", when(is_invalid, col("line_text"))
        )
    )
    outputs = {
        storage.DEFAULT_PART: classified.where(is_invalid),
        STATUS_COUNTS: rating_log.status_counts(classified),
    }
    return storage.write_tables(outputs, quarantine_path)[STATUS_COUNTS]


def build_combined_table(
    ratings: DataFrame, catalog: DataFrame, combined_path: str
) -> CombinedTable:
    """Join ratings to the prepared catalogue and overwrite the combined table."""
    combined = storage.write_table(
        combine_ratings(add_calendar_features(ratings), prepare_catalog(catalog)),
        combined_path,
    )
    row_count, null_genre_count = combined.agg(
        count("*"), count_if(isnull("genres"))
    ).first()
    logger.info(
        "The combined table has %d rows, %d of them with null genres",
        row_count,
        null_genre_count,
    )
    return CombinedTable(combined, row_count, null_genre_count)


def prepare_data(
    raw: RawDelivery, cleaned_folder: str, rebuild: bool = False
) -> CombinedTable:
    """Run the full preparation pipeline. Each step reads the previous step's stored output, so it is safe to rerun."""
    paths = CleanedFolder(cleaned_folder)
    catalog = materialize(clean_catalog(raw, paths.catalog).catalog)
    ingested = ingest_ratings(raw, catalog, paths.ratings, rebuild)
    return build_combined_table(ingested.ratings, catalog, paths.combined)
