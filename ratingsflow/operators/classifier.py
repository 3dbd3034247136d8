"""Predict genres from overview terms with naive Bayes, cross-validated over the whole catalogue.

The model is a table of counts, so each out-of-fold model is the total minus the held-out fold. All folds are
trained in a single aggregation, and a movie's own counts never leak into its prediction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_union,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    log,
    lower,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ratingsflow.functions.numbers import round_for_ranking
from ratingsflow.functions.text import LABEL_SEPARATOR, labels, words
from ratingsflow.functions.vectors import collect_ordered_list
from ratingsflow.operators.content.features import english_stop_words
from ratingsflow.operators.imputation import UNKNOWN, Predictor
from ratingsflow.operators.joins import join_lookup
from ratingsflow.operators.ordering import top_n_per_key
from ratingsflow.runtime import materialize, repartition_if_small, stage

# Sentinel term added to every overview with at least one word; its counts give the genre priors.
_PRIOR_TERM = ""
# Pseudo-count that smooths estimates towards the prior, so that rare terms carry little weight.
_SMOOTHING = 5.0
# Minimum z-score of term-genre co-occurrence that at least one term must reach to predict a secondary genre.
_SIGNIFICANCE_THRESHOLD = 3.0


def classify_genres(
    movies: DataFrame,
    stop_words: DataFrame | None = None,
    num_folds: int = 10,
    max_labels: int = 3,
    min_share: float = 0.15,
) -> DataFrame:
    """Return ``movie_id, is_labelled, predicted_genres``: the top genre, then significant ones with probability > 0.5.

    Folds are assigned by overview hash to prevent leakage between editions with the same text. A term is evidence for
    a genre only if the smoothed share of its overviews with that genre is at least ``min_share``; at 0, every term
    seen with the genre counts. Movies without an informative term are predicted as ``Unknown``.
    """
    stop_words = (
        english_stop_words(movies.sparkSession) if stop_words is None else stop_words
    )
    documents = repartition_if_small(movies).select(
        "movie_id",
        pmod(xxhash64(lower("overview")), lit(num_folds)).cast("int").alias("fold"),
        array_distinct(labels("genres")).alias("own"),
        array_distinct(words("overview")).alias("words"),
    )
    words_with_prior = when(size("words") > 0, array_append("words", _PRIOR_TERM))
    terms = documents.select(
        "movie_id", "fold", "own", explode(words_with_prior).alias("term")
    )
    terms = stage(
        join_lookup(
            terms,
            stop_words.where(col("word") != _PRIOR_TERM).toDF("term"),
            "term",
            "left_anti",
        )
    )
    genre_scores = (
        join_lookup(
            terms.drop("own"),
            _compute_log_odds(terms.where(size("own") > 0), num_folds, min_share),
            "term",
        )
        .select("movie_id", "genre", col("by_fold")[col("fold")].alias("said"))
        .where(isnotnull("said"))
        .groupBy("movie_id", "genre")
        .agg(
            (F.max("said.prior") + F.sum("said.evidence")).alias("log_odds"),
            bool_or("said.significant").alias("supported"),
        )
    )
    top_genres = top_n_per_key(
        genre_scores,
        ["movie_id"],
        [round_for_ranking(col("log_odds")).desc(), "genre"],
        max_labels,
    )
    predictions = (
        top_genres.where(
            (col("rank") == 1) | ((col("log_odds") > 0) & col("supported"))
        )
        .groupBy("movie_id")
        .agg(collect_ordered_list("genre", "rank").alias("predicted_genres"))
    )
    return movies.join(predictions.hint("merge"), "movie_id", "left").select(
        "movie_id",
        (size(labels("genres")) > 0).alias("is_labelled"),
        coalesce("predicted_genres", array(lit(UNKNOWN))).alias("predicted_genres"),
    )


def _count_out_of_fold(
    df: DataFrame, keys: Sequence[str], num_folds: int, output_col: str
) -> DataFrame:
    """Return an array of out-of-fold row counts for each key, indexed by fold."""
    return df.groupBy(*keys).agg(
        array(*(count_if(col("fold") != fold) for fold in range(num_folds))).alias(
            output_col
        )
    )


def _compute_log_odds(
    labelled_terms: DataFrame, num_folds: int, min_share: float
) -> DataFrame:
    """Return ``term, genre, by_fold``: the genre's prior log odds and the term's log-likelihood ratio per fold."""
    term_counts = materialize(
        _count_out_of_fold(labelled_terms, ["term"], num_folds, "with_term")
    )
    joint_counts = materialize(
        _count_out_of_fold(
            labelled_terms.withColumn("genre", explode("own")),
            ["term", "genre"],
            num_folds,
            "with_both",
        )
    )
    is_prior = col("term") == _PRIOR_TERM
    genre_counts = joint_counts.where(is_prior).select(
        "genre", col("with_both").alias("with_genre")
    )
    overview_counts = term_counts.where(is_prior).select("with_term").scalar()

    def log_odds(probability: Column) -> Column:
        return log(probability / (1 - probability))

    def compute_fold_evidence(joint_count: Column, fold: Column) -> Column:
        prior = (col("with_genre")[fold] + 0.5) / (col("overviews")[fold] + 1)
        posterior = (joint_count + _SMOOTHING * prior) / (
            col("with_term")[fold] + _SMOOTHING
        )
        is_informative = (joint_count > 0) & (posterior >= min_share)
        expected = col("with_term")[fold] * prior
        fold_stats = struct(
            log_odds(prior).alias("prior"),
            (log_odds(posterior) - log_odds(prior)).alias("evidence"),
            (
                joint_count - expected
                >= _SIGNIFICANCE_THRESHOLD * sqrt(expected * (1 - prior))
            ).alias("significant"),
        )
        return when(is_informative, fold_stats)

    counts = join_lookup(joint_counts.where(~is_prior), genre_counts, "genre").join(
        term_counts.hint("merge"), "term"
    )
    evidence = counts.withColumn("overviews", overview_counts).select(
        "term", "genre", transform("with_both", compute_fold_evidence).alias("by_fold")
    )
    return materialize(evidence).where(size(array_compact("by_fold")) > 0)


def evaluate_classifier(predictions: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute per-genre precision and recall on the labelled movies."""
    ground_truth = movies.select(
        "movie_id", array_distinct(labels("genres")).alias("own")
    )
    joined = predictions.where("is_labelled").join(
        ground_truth.hint("merge"), "movie_id"
    )
    actual, predicted = (
        array_contains(name, col("genre")) for name in ("own", "predicted_genres")
    )
    true_positives = count_if(actual & predicted)
    return (
        joined.withColumn("genre", explode(array_union("own", "predicted_genres")))
        .groupBy("genre")
        .agg(
            count_if(actual).alias("movie_count"),
            count_if(predicted).alias("predicted_count"),
            try_divide(true_positives, count_if(predicted)).alias("precision"),
            try_divide(true_positives, count_if(actual)).alias("recall"),
        )
    )


def classifier_predictor(stop_words: DataFrame | None = None) -> Predictor:
    """Wrap ``classify_genres`` as a predictor for ``impute_labels``."""

    def predict(movies: DataFrame) -> DataFrame:
        reply = array_join("predicted_genres", LABEL_SEPARATOR).alias("reply")
        return (
            classify_genres(movies, stop_words)
            .where(~col("is_labelled"))
            .select("movie_id", reply)
        )

    return predict
