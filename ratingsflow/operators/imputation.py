"""Impute missing genres from overviews using logged replies, a nearest-centroid classifier or a language model."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    length,
    posexplode,
    sqrt,
    transform,
    when,
)

from ratingsflow.functions.numbers import round_for_ranking
from ratingsflow.functions.text import LABEL_SEPARATOR, labels, strip
from ratingsflow.functions.vectors import collect_ordered_list
from ratingsflow.operators.cleaning import get_first_successful_replies
from ratingsflow.operators.content.space import text_tfidf
from ratingsflow.operators.genres import known_genres
from ratingsflow.operators.joins import join_lookup
from ratingsflow.operators.ordering import deduplicate_by_key
from ratingsflow.runtime import materialize

UNKNOWN = "Unknown"

# Takes the whole catalogue and returns ``movie_id, reply`` for movies without genres; a null reply is a failure.
Predictor = Callable[[DataFrame], DataFrame]

_PROMPT_TEMPLATE = (
    "Which genres does this plot belong to? Choose only among {genres}. "
    "Answer with the chosen names joined by '|' and nothing else, or with Unknown if none fits.\n\nPlot: "
)


def validate_replies(replies: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    """Add a ``genres`` column with the labels from ``reply`` that are in the vocabulary, in their original order.

    The value is ``Unknown`` if the reply has no valid labels, and null if the reply is null.
    """
    parsed_labels = array_distinct(
        transform(labels("reply"), lambda label: strip(label))
    )
    candidates = replies.select(key, posexplode(parsed_labels).alias("place", "genre"))
    valid_genres = (
        join_lookup(candidates, vocabulary, "genre", "left_semi")
        .groupBy(key)
        .agg(
            array_join(collect_ordered_list("genre", "place"), LABEL_SEPARATOR).alias(
                "genres"
            )
        )
    )
    fallback = when(isnotnull("reply"), UNKNOWN)
    return replies.join(valid_genres.hint("merge"), key, "left").withColumn(
        "genres", coalesce("genres", fallback)
    )


def validate_logged_replies(details: DataFrame, replies: DataFrame) -> DataFrame:
    """Return ``record_no, reply_no, genres, status`` for each details record that has an overview but no genres."""
    records = materialize(
        details.select(
            "record_no", "genres", isnotnull("overview").alias("has_overview")
        )
    )
    unlabelled = records.where(isnull("genres") & col("has_overview")).select(
        "record_no"
    )
    with_replies = unlabelled.join(
        get_first_successful_replies(replies).hint("merge"), "record_no", "left"
    )
    status = (
        when(isnull("genres"), "failed")
        .when(col("genres") == UNKNOWN, "unknown")
        .otherwise("filled")
    )
    validated = validate_replies(with_replies, "record_no", known_genres(records))
    return validated.select("record_no", "reply_no", "genres", status.alias("status"))


def impute_labels(movies: DataFrame, predictor: Predictor) -> DataFrame:
    """Fill null genres with the predictor's validated reply for each movie ID. Failed predictions stay null."""
    replies = deduplicate_by_key(
        predictor(movies), ["movie_id"], [asc_nulls_last("reply")]
    )
    validated = validate_replies(materialize(replies), "movie_id", known_genres(movies))
    joined = movies.join(
        validated.select("movie_id", col("genres").alias("guess")).hint("merge"),
        "movie_id",
        "left",
    )
    return joined.withColumn("genres", coalesce("genres", "guess")).select(
        *movies.columns
    )


def nearest_genre_centroid(
    movies: DataFrame, stop_words: DataFrame | None = None
) -> DataFrame:
    """Predict a genre for each movie with null genres, using the nearest TF-IDF centroid of the overviews.

    Returns ``movie_id, predicted_genre, score``. A movie that shares no term with any genre gets ``Unknown`` and a
    score of 0.
    """
    weights = materialize(text_tfidf(movies, stop_words))
    movie_genres = movies.select(
        "movie_id", explode(array_distinct(labels("genres"))).alias("predicted_genre")
    )
    term_sums = (
        weights.join(movie_genres.hint("merge"), "movie_id")
        .groupBy("predicted_genre", "term")
        .agg(F.sum("weight").alias("total"))
    )
    norm = sqrt(F.sum(F.pow("total", 2)).over(Window.partitionBy("predicted_genre")))
    centroids = materialize(
        term_sums.select(
            "predicted_genre", "term", (col("total") / norm).alias("direction")
        )
    )
    unlabelled = movies.where(isnull("genres")).select("movie_id")
    scores = (
        join_lookup(
            weights.join(unlabelled.hint("merge"), "movie_id"), centroids, "term"
        )
        .groupBy("movie_id", "predicted_genre")
        .agg(F.sum(col("weight") * col("direction")).alias("score"))
    )
    nearest = deduplicate_by_key(
        scores,
        ["movie_id"],
        [round_for_ranking(col("score")).desc(), "predicted_genre"],
    )
    return unlabelled.join(nearest.hint("merge"), "movie_id", "left").fillna(
        {"predicted_genre": UNKNOWN, "score": 0.0}
    )


def centroid_predictor(stop_words: DataFrame | None = None) -> Predictor:
    """Build a nearest-centroid predictor that requires no external service."""
    return lambda movies: nearest_genre_centroid(movies, stop_words).select(
        "movie_id", col("predicted_genre").alias("reply")
    )


def language_model_predictor(
    client: Callable[[str], str],
    requests_per_minute: int = 50,
    max_prompt_length: int = 8_000,
    callers: int = 5,
) -> Predictor:
    """Build a predictor that sends one prompt per distinct overview to a hosted model through ``client``.

    The rate limit is split across ``callers`` tasks, each throttled to its share. Genres stay null if the call fails
    or the overview is too long for the prompt, since truncating it would classify a different text.
    """
    callers = min(callers, requests_per_minute)
    delay_seconds = 60 / (requests_per_minute // callers)

    def send_throttled(prompt: str) -> str | None:
        time.sleep(delay_seconds)
        try:
            return client(prompt)
        except Exception:
            logging.getLogger(__name__).exception("A genre request failed")
            return None

    def predict(movies: DataFrame) -> DataFrame:
        # Bound the rows collected to the driver: the prompt can never fit more labels than it has characters.
        genres = [
            row.genre
            for row in known_genres(movies).orderBy("genre").take(max_prompt_length)
        ]
        prompt_prefix = _PROMPT_TEMPLATE.format(genres=LABEL_SEPARATOR.join(genres))
        if len(prompt_prefix) >= max_prompt_length:
            raise ValueError(
                f"The known genres alone exceed the prompt limit of {max_prompt_length} characters"
            )

        def call_model(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(
                    reply=[
                        send_throttled(prompt_prefix + overview)
                        for overview in batch["overview"]
                    ]
                )

        fits_prompt = length("overview").between(
            1, max_prompt_length - len(prompt_prefix)
        )
        eligible = movies.where(isnull("genres") & fits_prompt).select(
            "movie_id", "overview"
        )
        replies = (
            eligible.select("overview")
            .distinct()
            .repartition(callers)
            .mapInPandas(call_model, "overview string, reply string")
        )
        return join_lookup(eligible, materialize(replies), "overview").select(
            "movie_id", "reply"
        )

    return predict
