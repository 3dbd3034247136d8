"""Movie features in five groups: genre and overview TF-IDF, scaled vote average and count, and one-hot year bin.

Spark ML's transformers are not used because their IDF smoothing and handling of constant columns give different
results, and they hold the entire vocabulary in one process.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    inline,
    lit,
    log,
    log1p,
    lower,
    posexplode,
    size,
    struct,
    when,
)

from ratingsflow.functions.numbers import finite_or_null
from ratingsflow.functions.text import labels, words
from ratingsflow.operators.catalog import YearBins
from ratingsflow.operators.ordering import top_n_rows
from ratingsflow.runtime import create_small_df, repartition_if_small, union_all

FEATURE_GROUPS = GENRE, OVERVIEW, VOTE_AVG, VOTE_COUNT, YEAR = (
    "genre",
    "overview",
    "vote_avg",
    "vote_count",
    "year",
)
VOTE_GROUPS = (VOTE_AVG, VOTE_COUNT)
MISSING_PERIOD = "missing"
MAX_TERMS = 30

_TEXTS_PER_TASK = 10_000


def tokens(group: str) -> Column:
    """Return a movie's tokens for a feature group, including duplicates."""
    if group == GENRE:
        return labels(lower("genres"))
    if group == OVERVIEW:
        return words("overview")
    if group == YEAR:
        return array(coalesce("release_year_bins", lit(MISSING_PERIOD)))
    return array(lit(group))


def _vote_feature(group: str) -> Column:
    """Return the unscaled vote feature. Vote counts are long-tailed, so they are log-transformed."""
    if group == VOTE_AVG:
        return finite_or_null(col("vote_average"))
    return when(col("vote_count") >= 0, log1p(finite_or_null(col("vote_count"))))


@dataclass(frozen=True)
class ScalingParams:
    """Fitted parameters: the movie count, the range of each vote feature, and the release year bins.

    ``year_bins`` is None when the input has ``release_year_bins`` instead of ``release_year``.
    """

    movie_count: int
    vote_ranges: dict[str, tuple[float | None, float | None]]
    year_bins: YearBins | None

    @classmethod
    def fit(cls, movies: DataFrame) -> ScalingParams:
        has_years = "release_year" in movies.columns
        columns = [
            *map(_vote_feature, VOTE_GROUPS),
            col("release_year") if has_years else lit(0),
        ]
        ranges = [array(F.min(column), F.max(column)) for column in columns]
        count, *vote_ranges, year_range = movies.agg(F.count("*"), *ranges).first()
        return cls(
            count,
            dict(zip(VOTE_GROUPS, map(tuple, vote_ranges))),
            YearBins(*year_range) if has_years else None,
        )

    def scaled_vote(self, group: str) -> Column:
        """Min-max scale a vote feature without clipping. Missing values and constant columns map to 0."""
        low, high = self.vote_ranges[group]
        return (
            lit(0.0)
            if low == high
            else coalesce((_vote_feature(group) - low) / (high - low), lit(0.0))
        )

    def with_periods(self, movies: DataFrame) -> DataFrame:
        if self.year_bins is None:
            return movies
        return movies.withColumn(
            "release_year_bins", self.year_bins.label(col("release_year"))
        )


def scale_votes(movies: DataFrame) -> DataFrame:
    """Min-max scale each movie's vote average and log vote count to [0, 1]."""
    params = ScalingParams.fit(movies)
    return movies.select(
        "movie_id",
        *(params.scaled_vote(group).alias(f"{group}_scaled") for group in VOTE_GROUPS),
    )


def repartition_texts(movies: DataFrame, movie_count: int) -> DataFrame:
    """Repartition a large catalogue for tokenisation, since well-compressed text may be read into few partitions."""
    return repartition_if_small(movies) if movie_count > _TEXTS_PER_TASK else movies


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's built-in English stop words, the default when the caller provides none."""
    return create_small_df(
        spark,
        [(word,) for word in StopWordsRemover.loadDefaultStopWords("english")],
        "word string",
    )


def _compute_token_statistics(
    movies: DataFrame, groups: Sequence[str], movie_count: int
) -> DataFrame:
    """Compute the total count, document frequency and smoothed IDF of each token.

    Each movie's distinct tokens are prepended to its full token list, so both counts come from a single aggregation
    that supports map-side combine.
    """
    token_lists = array(
        *(
            struct(lit(group).alias("feature_group"), tokens(group).alias("tokens"))
            for group in groups
        )
    )
    return (
        movies.select(inline(token_lists))
        .withColumn("distinct", array_distinct("tokens"))
        .withColumn("firsts", size("distinct"))
        .select(
            "feature_group",
            "firsts",
            posexplode(concat("distinct", "tokens")).alias("place", "feature"),
        )
        .groupBy("feature_group", "feature")
        .agg(
            count_if(col("place") >= col("firsts")).alias("total_count"),
            count_if(col("place") < col("firsts")).alias("movie_count"),
        )
        .withColumn("idf", log((1 + movie_count) / (1 + col("movie_count"))) + 1)
    )


def build_text_vocabulary(
    movies: DataFrame,
    movie_count: int,
    stop_words: DataFrame | None,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Return the most frequent overview terms, excluding stop words, with their ``rank`` and ``idf``."""
    stop_words = (
        english_stop_words(movies.sparkSession) if stop_words is None else stop_words
    )
    terms = _compute_token_statistics(
        repartition_texts(movies, movie_count), [OVERVIEW], movie_count
    )
    filtered_terms = terms.join(
        stop_words.select(col("word").alias("feature")), "feature", "left_anti"
    )
    return top_n_rows(filtered_terms, [desc("total_count"), "feature"], max_terms)


def vocabulary(
    movies: DataFrame,
    movie_count: int,
    groups: Sequence[str],
    stop_words: DataFrame | None,
    max_terms: int,
) -> DataFrame:
    """Return ``feature_group, feature, total_count, movie_count, idf`` for all features of the given groups."""
    vocabularies = []
    if uncapped_groups := [group for group in groups if group != OVERVIEW]:
        vocabularies.append(
            _compute_token_statistics(movies, uncapped_groups, movie_count)
        )
    if OVERVIEW in groups:
        vocabularies.append(
            build_text_vocabulary(movies, movie_count, stop_words, max_terms).drop(
                "rank"
            )
        )
    return union_all(vocabularies)
