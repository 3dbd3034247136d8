"""Approximate audience and long-tail statistics that accept a small, known error to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lpad,
    percentile_approx,
    posexplode,
)

from ratingsflow.functions.dates import parse_date
from ratingsflow.functions.text import labels
from ratingsflow.operators.joins import join_lookup
from ratingsflow.operators.ordering import top_n_per_key
from ratingsflow.runtime import union_all


def estimate_distinct_raters(
    ratings: DataFrame, movies: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct customers per genre, for each year and for ``all`` time.

    Only HyperLogLog sketches are shuffled, and the all-time estimate comes from the union of the yearly sketches.
    The default precision gives a standard error of 0.8%.
    """
    genres = movies.select("movie_id", array_distinct(labels("genres")).alias("genres"))
    ratings_with_year = ratings.select(
        "movie_id", "customer_id", F.year(parse_date(col("rating_date"))).alias("year")
    )
    yearly_sketches = (
        join_lookup(ratings_with_year, genres, "movie_id", rescan=True)
        .select(explode("genres").alias("genre"), "year", "customer_id")
        .groupBy("genre", "year")
        .agg(hll_sketch_agg("customer_id", precision_bits).alias("raters"))
    )
    periods = array_compact(array(lpad(col("year").cast("string"), 4, "0"), lit("all")))
    return (
        yearly_sketches.withColumn("period", explode(periods))
        .groupBy("genre", "period")
        .agg(hll_sketch_estimate(hll_union_agg("raters")).alias("customer_estimate"))
    )


def activity_quantiles(
    ratings: DataFrame,
    permilles: Sequence[int] = (250, 500, 750, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of the rating count per customer and per movie, with relative rank error ``1 / accuracy``."""
    quantiles = percentile_approx(
        "rows", [permille / 1000 for permille in permilles], accuracy
    )
    counts = union_all(
        ratings.groupBy(f"{entity}_id")
        .agg(count("*").alias("rows"))
        .select(lit(entity).alias("kind"), "rows")
        for entity in ("customer", "movie")
    )
    return (
        counts.groupBy("kind")
        .agg(count("*").alias("entity_count"), quantiles.alias("estimates"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .select(
            "kind",
            get(lit(list(permilles)), "place").alias("permille"),
            "entity_count",
            "estimate",
        )
    )


def most_rated_by_year(ratings: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most rated movies of each year.

    The counts are exact. The error of a frequent-items sketch scales with the total row count and would dominate the
    lower ranks of a long-tailed catalogue, while exact counts with map-side aggregation cost about the same.
    """
    year = F.year(parse_date(col("rating_date"))).alias("rating_year")
    counts = (
        ratings.groupBy(year, "movie_id")
        .agg(count(year).alias("count_estimate"))
        .where("count_estimate > 0")
    )
    ranked = top_n_per_key(
        counts, ["rating_year"], [desc("count_estimate"), "movie_id"], top_n
    )
    return ranked.select("rating_year", "rank", "movie_id", "count_estimate")
