"""Tests for genre imputation: classifier holdout accuracy and the hosted language model adapter."""

import time

import pytest
from pyspark.sql.functions import col, md5

from ratingsflow.operators.classifier import evaluate_classifier, classify_genres
from ratingsflow.operators.imputation import impute_labels, language_model_predictor
from ratingsflow.queries import catalog
from ratingsflow.sources.tables import load_table
from tests.comparison import assert_rows, collect_rows

MOVIES_SCHEMA = "movie_id bigint, genres string, overview string"


def test_classifier_is_accurate_on_held_out_movies(spark, medium_tables):
    rows = (
        catalog.genre_classifier(spark, medium_tables)
        .join(load_table(spark, medium_tables, "movies"), "movie_id", "full")
        .collect()
    )
    true_genres = {
        row.movie_id: set((row.genres or "").split("|")) - {""} for row in rows
    }
    assert all(row.is_labelled == bool(true_genres[row.movie_id]) for row in rows)
    assert all(
        1 <= len(set(row.predicted_genres)) == len(row.predicted_genres) <= 3
        for row in rows
    )
    assert all(
        row.predicted_genres == ["Unknown"]
        for row in rows
        if not (row.overview or "").strip()
    )
    eval_rows = [
        row for row in rows if row.is_labelled and (row.overview or "").strip()
    ]
    assert sum(
        row.predicted_genres[0] in true_genres[row.movie_id] for row in eval_rows
    ) >= 0.7 * len(eval_rows)
    is_correct = [
        label in true_genres[row.movie_id]
        for row in eval_rows
        for label in row.predicted_genres
    ]
    assert sum(is_correct) >= 0.6 * len(is_correct)


def test_movie_label_does_not_leak_into_its_own_prediction(spark):
    common_genre_rows = [
        (movie_id, "War", f"battle number{movie_id}") for movie_id in range(40)
    ]
    movies = spark.createDataFrame(
        [
            *common_genre_rows,
            (98, "Unique", "zebra"),
            (99, "Unique", "ZEBRA"),
            (100, None, "A battle"),
        ],
        MOVIES_SCHEMA,
    )
    predictions = classify_genres(movies).where("movie_id > 97")
    assert_rows(
        predictions,
        [(98, True, ["Unknown"]), (99, True, ["Unknown"]), (100, False, ["War"])],
    )


def test_accuracy_by_genre(spark):
    movies = spark.createDataFrame(
        [(1, "War|Drama", ""), (2, "War", ""), (3, None, "")], MOVIES_SCHEMA
    )
    predictions = spark.createDataFrame(
        [(1, True, ["War"]), (2, True, ["Drama"]), (3, False, ["War"])],
        "movie_id bigint, is_labelled boolean, predicted_genres array<string>",
    )
    assert_rows(
        evaluate_classifier(predictions, movies),
        [("War", 2, 1, 1.0, 0.5), ("Drama", 1, 1, 0.0, 0.0)],
    )


def test_language_model_responses_are_validated_and_failures_stay_null(spark, tmp_path):
    # Use a stub client with synthetic responses.
    responses = {"tears": " Drama |Opera|War", "chatter": "I think it is a drama."}

    def stub_client(prompt):
        (tmp_path / str(time.time())).write_text(prompt)
        return responses[prompt.split()[-1]]

    rows = [
        (1, "Drama|War", "tears"),
        (2, None, "tears"),
        (3, None, "tears"),
        (4, None, "chatter"),
        (5, None, "failure"),
    ]
    movies = spark.createDataFrame(
        [*rows, (6, None, None), (7, None, "long " * 2_000 + "tears")], MOVIES_SCHEMA
    )
    imputed_df = impute_labels(
        movies,
        language_model_predictor(stub_client, requests_per_minute=300, callers=1),
    )
    expected = ["Drama|War", "Drama|War", "Drama|War", "Unknown", None, None, None]
    assert collect_rows(imputed_df.orderBy("movie_id").select("genres")) == [
        (genres,) for genres in expected
    ]
    call_times = sorted(float(path.name) for path in tmp_path.iterdir())
    assert len(call_times) == 3
    assert (
        min(later - earlier for earlier, later in zip(call_times, call_times[1:]))
        >= 60 / 300
    )
    assert all("Drama|War" in path.read_text() for path in tmp_path.iterdir())


def test_rejects_vocabulary_exceeding_prompt_limit(spark):
    movies = spark.range(500).select(
        col("id").alias("movie_id"), md5(col("id").cast("string")).alias("genres")
    )
    with pytest.raises(ValueError, match="prompt limit"):
        language_model_predictor(str)(movies)
