"""Convert rating histories to search input, and search matches to recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, broadcast, get, posexplode

from ratingsflow.functions.vectors import collect_ordered_list
from ratingsflow.operators.catalog import attach_titles
from ratingsflow.operators.joins import fits_broadcast, join_narrow_lookup

# For lists up to this length, titles are looked up with one broadcast join per rank to avoid a shuffle.
_MAX_JOINS = 20


def filter_by_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the rows whose ``customer_id`` appears in ``customers``."""
    return join_narrow_lookup(
        df, customers.select("customer_id"), "customer_id", "left_semi"
    )


def get_rated_pairs(
    ratings: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    """Return the distinct ``customer_id, movie_id`` pairs, optionally restricted to the given customers."""
    pairs = ratings.select("customer_id", "movie_id")
    return (
        pairs if customers is None else filter_by_customers(pairs, customers)
    ).distinct()


def to_query_items(history: DataFrame) -> DataFrame:
    return history.withColumnsRenamed(
        {"customer_id": "query_id", "movie_id": "item_id"}
    )


def to_recommendations(matches: DataFrame) -> DataFrame:
    if "item_ids" in matches.columns:
        return matches.selectExpr(
            "query_id AS customer_id", "item_ids AS movie_ids", "scores"
        )
    return matches.selectExpr(
        "query_id AS customer_id", "rank", "item_id AS movie_id", "score"
    )


def attach_recommendation_titles(
    recommendations: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add movie titles to ranked recommendations. Unknown movies get a null title."""
    return attach_titles(recommendations, movies).select(
        "customer_id", "rank", "movie_id", "title", "score"
    )


def collect_recommendation_lists(
    recs: DataFrame, movies: DataFrame, max_length: int
) -> DataFrame:
    """Return each customer's ``movie_ids`` (up to ``max_length``) and their known titles as ``recommended_movies``."""
    recs = recs.select("customer_id", "movie_ids")
    titles = movies.select("movie_id", "title")
    if 0 < max_length <= _MAX_JOINS and fits_broadcast(titles):
        for index in range(max_length):
            title_lookup = broadcast(titles.toDF("listed_id", f"title_{index}"))
            recs = recs.withColumn("listed_id", get("movie_ids", index)).join(
                title_lookup, "listed_id", "left"
            )
        known_titles = array_compact(
            array(*(f"title_{index}" for index in range(max_length)))
        )
        return recs.select(
            "customer_id", "movie_ids", known_titles.alias("recommended_movies")
        )
    return (
        attach_titles(
            recs.select(
                "customer_id", posexplode("movie_ids").alias("rank", "movie_id")
            ),
            titles,
        )
        .groupBy("customer_id")
        .agg(
            collect_ordered_list("movie_id", "rank").alias("movie_ids"),
            collect_ordered_list("title", "rank").alias("recommended_movies"),
        )
    )
