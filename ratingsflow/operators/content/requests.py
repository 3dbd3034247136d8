"""Serve recommendation requests (``request_id, customer_id, title, top_n``) from a content model.

Each distinct title or customer is searched only once, using the largest ``top_n`` requested for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from ratingsflow.functions.vectors import collect_ordered_list
from ratingsflow.operators.catalog import attach_titles
from ratingsflow.operators.content.features import FEATURE_GROUPS
from ratingsflow.operators.content.model import ContentModel
from ratingsflow.operators.content.personal import profiles, recommend_to
from ratingsflow.operators.content.similarity import similar_to, weighted_similarity
from ratingsflow.operators.history import get_rated_pairs
from ratingsflow.operators.joins import join_lookup
from ratingsflow.runtime import materialize

DEFAULT_TOP_N = 10


def _resolve_movie_id(
    model: ContentModel, requests: DataFrame, how: str = "inner"
) -> DataFrame:
    """Replace the requested title with its ``movie_id``, using the lowest ID if several movies share the title."""
    title_ids = (
        model.movies.where(isnotnull("title"))
        .groupBy("title")
        .agg(F.min("movie_id").alias("movie_id"))
    )
    return join_lookup(requests, title_ids, "title", how).drop("title")


def _with_result_limit(requests: DataFrame) -> DataFrame:
    return requests.withColumn("length", coalesce("top_n", lit(DEFAULT_TOP_N))).where(
        col("length") > 0
    )


def _get_top_results(
    requests: DataFrame, key: str, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the top ``length`` results for each request, searching once per distinct ``key`` value."""
    limits = materialize(requests.select(key, "length").dropna().distinct())
    ranked = search_fn(limits.groupBy(key).agg(F.max("length").alias("length")))
    top_results = materialize(
        join_lookup(ranked, limits, key).where(col("rank") <= col("length"))
    )
    return join_lookup(
        requests.select("request_id", key, "length"), top_results, [key, "length"]
    )


def answer_title_requests(model: ContentModel, requests: DataFrame) -> DataFrame:
    """Return the movies most similar to each requested title, with the cosine similarity per feature group."""

    def find_similar(queries: DataFrame) -> DataFrame:
        scored = weighted_similarity(model, similar_to(model, queries).drop("score"))
        return attach_titles(scored, model.movies, "similar_movie_id")

    return _get_top_results(
        _resolve_movie_id(model, _with_result_limit(requests)), "movie_id", find_similar
    ).select(
        "request_id",
        "rank",
        col("movie_id").alias("query_movie_id"),
        col("similar_movie_id").alias("movie_id"),
        "title",
        "score",
        *(f"{group}_cosine" for group in FEATURE_GROUPS),
    )


def answer_customer_requests(
    model: ContentModel, ratings: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the top-scoring movies that each requesting customer has not yet rated."""

    def recommend_with_titles(queries: DataFrame) -> DataFrame:
        return attach_titles(recommend_to(model, ratings, queries), model.movies)

    results = _get_top_results(
        _with_result_limit(requests), "customer_id", recommend_with_titles
    )
    return results.select(
        "request_id", "rank", "customer_id", "movie_id", "title", "score"
    )


def reply_to_requests(
    model: ContentModel, ratings: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return exactly one ``request_id, basis, movie_ids`` row per request.

    ``basis`` is ``title`` if the title is known, ``customer`` if only a rating history is available, else ``none``.
    """
    resolved = materialize(
        _resolve_movie_id(model, _with_result_limit(requests), "left")
    )
    by_title = _get_top_results(
        resolved, "movie_id", lambda queries: similar_to(model, queries)
    ).select(
        "request_id",
        lit("title").alias("basis"),
        "rank",
        col("similar_movie_id").alias("movie_id"),
    )
    by_customer = _get_top_results(
        resolved.where(isnull("movie_id")),
        "customer_id",
        lambda queries: recommend_to(model, ratings, queries),
    ).select("request_id", lit("customer").alias("basis"), "rank", "movie_id")
    recommendations = (
        by_title.unionByName(by_customer)
        .groupBy("request_id", "basis")
        .agg(collect_ordered_list("movie_id", "rank").alias("movie_ids"))
    )
    return requests.join(recommendations.hint("merge"), "request_id", "left").select(
        "request_id",
        coalesce("basis", lit("none")).alias("basis"),
        coalesce("movie_ids", array().cast("array<bigint>")).alias("movie_ids"),
    )


def explain_requests(
    model: ContentModel, ratings: DataFrame, requests: DataFrame
) -> DataFrame:
    """Break down the requested title's score for the requesting customer into one row per feature group.

    ``mean_cosine`` is the group's mean cosine similarity between the title and the customer's rated movies. The five
    weighted ``contribution`` values sum to the title's recommendation score.
    """
    join_keys = ["customer_id", "movie_id"]
    space = model.space
    resolved = _resolve_movie_id(
        model, requests.where(isnotnull("customer_id"))
    ).select("request_id", *join_keys)
    pairs = materialize(resolved.select(*join_keys).distinct())
    history = materialize(get_rated_pairs(ratings, pairs))
    profile_df = materialize(
        profiles(history, model.vectors(), space).select(
            "customer_id", *space.prefixed("taste")
        )
    )
    group_structs = [
        struct(
            lit(group).alias("feature_group"),
            space.group_dot(group, "taste").alias("mean_cosine"),
            lit(float(model.weights[group])).alias("weight"),
        )
        for group in FEATURE_GROUPS
    ]
    group_scores = (
        join_lookup(
            join_lookup(pairs, model.vectors(), "movie_id"), profile_df, "customer_id"
        )
        .select(*join_keys, inline(array(*group_structs)))
        .join(history.withColumn("seen", lit(True)).hint("merge"), join_keys, "left")
    )
    return join_lookup(resolved, materialize(group_scores), join_keys).select(
        "request_id",
        "feature_group",
        *join_keys,
        isnotnull("seen").alias("already_rated"),
        "mean_cosine",
        (col("mean_cosine") * col("weight")).alias("contribution"),
    )
