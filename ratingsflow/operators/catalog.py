"""Prepare the catalogue for modelling, join it to ratings, and extract it from the joined table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    floor,
    get,
    least,
    lit,
    when,
)

from ratingsflow.functions.dates import FRIDAY, calendar_columns, parse_date
from ratingsflow.functions.numbers import finite_or_null, parse_number
from ratingsflow.functions.vectors import literal_array
from ratingsflow.operators.joins import join_lookup
from ratingsflow.operators.ordering import deduplicate_by_key

# Movie attributes in the prepared catalogue, denormalised onto each rating in the combined table.
MOVIE_COLUMNS = (
    "title",
    "genres",
    "overview",
    "popularity",
    "vote_average",
    "vote_count",
    "release_year_bins",
)
RATING_COLUMNS = (
    "movie_id",
    "customer_id",
    "rating",
    "rating_month",
    "rating_year",
    "rating_weekday",
    "is_weekday",
)

_ITEM_COLUMNS = (
    "title",
    "overview",
    "genres",
    "vote_average",
    "vote_count",
    "release_year_bins",
)


@dataclass(frozen=True)
class YearBins:
    """Equal-width release year bins from the oldest year to the newest.

    Bins exclude their upper edge, so the newest year has no bin unless ``include_newest`` is set.
    """

    oldest: int | None
    newest: int | None
    count: int = 8
    include_newest: bool = False

    @classmethod
    def fit(
        cls, movies: DataFrame, num_bins: int = 8, include_newest: bool = False
    ) -> YearBins:
        return cls(
            *movies.agg(F.min("release_year"), F.max("release_year")).first(),
            num_bins,
            include_newest,
        )

    def label(self, year: Column) -> Column:
        """Return the bin label for a year, such as ``1969-1982``, or null if it is out of range."""
        if self.oldest is None:
            return lit(None).cast("string")
        span = self.newest - self.oldest
        if not span:
            return when(year == self.oldest, f"{self.oldest}-{self.newest}")
        edges = [
            int(self.oldest + step * span / self.count)
            for step in range(self.count + 1)
        ]
        labels = literal_array(
            [f"{low}-{high}" for low, high in zip(edges, edges[1:])], "string"
        )
        index = least(
            floor((year.cast("bigint") - self.oldest) * self.count / span),
            lit(self.count - 1),
        )
        max_year = self.newest if self.include_newest else self.newest - 1
        return when(year.between(self.oldest, max_year), get(labels, index.cast("int")))


def clean_numeric_columns(movies: DataFrame) -> DataFrame:
    """Parse ``popularity`` in the staged catalogue as a number and replace NaN and infinite values with null."""
    numeric_cols = {
        name: finite_or_null(col(name))
        for name in ("budget", "vote_average", "vote_count")
    }
    return movies.withColumns(
        {
            **numeric_cols,
            "popularity": parse_number(col("popularity"), decimal_comma=True),
        }
    )


def prepare_catalog(movies: DataFrame, year_bins: YearBins | None = None) -> DataFrame:
    """Clean numeric columns, bin the release year, and drop budget and producers, which are mostly missing."""
    year_bin = (year_bins or YearBins.fit(movies)).label(col("release_year"))
    return (
        clean_numeric_columns(movies)
        .withColumn("release_year_bins", year_bin)
        .select("movie_id", *MOVIE_COLUMNS)
    )


def add_calendar_features(ratings: DataFrame, weekend_start: int = FRIDAY) -> DataFrame:
    """Replace the ``rating_date`` string with month, year, weekday and day type; all null for an unparseable date."""
    parsed = ratings.withColumn("rating_date", parse_date(col("rating_date")))
    return parsed.withColumns(calendar_columns(col("rating_date"), weekend_start)).drop(
        "rating_date"
    )


def filter_catalog_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep ratings of movies in the catalogue. The semi join prevents duplicate movie ids from duplicating ratings."""
    return join_lookup(ratings, movies.select("movie_id"), "movie_id", "left_semi")


def combine_ratings(dated_ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the combined table by joining ratings and their calendar features to the prepared catalogue."""
    return join_lookup(dated_ratings, catalog, "movie_id", rescan=True).select(
        *RATING_COLUMNS, *MOVIE_COLUMNS
    )


def extract_items(combined: DataFrame) -> DataFrame:
    """Deduplicate the combined table to one row per movie. On conflict, keep the entire row that sorts first."""
    items = combined.withColumns(
        {name: finite_or_null(col(name)) for name in ("vote_average", "vote_count")}
    )
    items = items.select("movie_id", *_ITEM_COLUMNS).distinct()
    deduplicated = deduplicate_by_key(
        items, ["movie_id"], [asc_nulls_last(name) for name in _ITEM_COLUMNS]
    )
    return deduplicated.fillna({"overview": ""})


def build_title_lookup(combined: DataFrame) -> DataFrame:
    """Return the same ``movie_id, title`` pairs as ``extract_items`` without reading the other columns."""
    return (
        combined.select("movie_id", "title")
        .distinct()
        .groupBy("movie_id")
        .agg(F.min("title").alias("title"))
    )


def attach_titles(
    df: DataFrame, movies: DataFrame, key: str = "movie_id", output_col: str = "title"
) -> DataFrame:
    """Left join movie titles on the ``key`` column; unmatched movies get a null title."""
    return join_lookup(
        df,
        movies.select(col("movie_id").alias(key), col("title").alias(output_col)),
        key,
        "left",
    )


def find_unmatched_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return movies the inner join drops: ``uncatalogued`` (only in ratings) or ``unrated`` (only in the catalogue)."""
    rating_counts = ratings.groupBy("movie_id").agg(F.count("*").alias("rating_count"))
    unrated = movies.join(
        rating_counts.hint("merge"), "movie_id", "left_anti"
    ).selectExpr(
        "movie_id",
        "'unrated' AS status",
        "title",
        "0L AS rating_count",
        "0L AS customer_count",
    )
    uncatalogued = (
        join_lookup(
            ratings, movies.select("movie_id"), "movie_id", "left_anti", rescan=True
        )
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("rating_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
        .withColumn("status", lit("uncatalogued"))
    )
    return unrated.unionByName(uncatalogued, allowMissingColumns=True)
