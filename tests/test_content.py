"""Tests for the content model: a worked example, large-scale execution strategies, and approximate job quality."""

import numpy as np
import pytest

from ratingsflow import settings
from ratingsflow.operators.content.model import DEFAULT_WEIGHTS, ContentModel
from ratingsflow.operators.segments import segment_customers
from ratingsflow.queries import collaborative, content, content_sql, preparation
from tests.comparison import assert_matches_sql, connect_duckdb, collect_rows
from tests.sql_cases import SQL_BY_QUERY

MOVIES_SCHEMA = (
    "movie_id bigint, title string, genres string, overview string, vote_average double, vote_count double, "
    "release_year_bins string"
)

SPARSE_FEATURES_CONF = {settings.DENSE_FEATURES: 12}
SMALL_TILES_CONF = {settings.TILE_VALUES: 16 * 25}
NO_BROADCAST_CONF = {settings.BROADCAST_BYTES: 0}


@pytest.fixture(scope="module")
def model(spark):
    movies = [
        (1, "One", "Drama|War", "the war ends", 8.0, 99.0, "A"),
        (2, "Two", "Drama", "love and war", 6.0, 9.0, "A"),
        (3, "Three", "Comedy", "love love story", 4.0, 0.0, "B"),
        (4, "Four", "Comedy|Drama", None, 7.0, 9.0, None),
    ]
    return ContentModel.fit(spark.createDataFrame(movies, MOVIES_SCHEMA))


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame(
        [(10, 1), (10, 1), (20, 2), (20, 3), (30, 99)],
        "customer_id bigint, movie_id bigint",
    )


def test_with_weights_merges_overrides_and_rejects_unknown_keys(model):
    assert model.with_weights({"year": -2}).weights == {**DEFAULT_WEIGHTS, "year": -2}
    with pytest.raises(ValueError, match="director"):
        model.with_weights({"director": 1})


@pytest.mark.parametrize(
    ("query", "limits"),
    [
        (content.updated_movie_features, SPARSE_FEATURES_CONF),
        (content.customer_profiles, SPARSE_FEATURES_CONF | NO_BROADCAST_CONF),
        (content.request_score_breakdown, SPARSE_FEATURES_CONF),
        (content.reweighted_similar_movies, SPARSE_FEATURES_CONF),
        (content.new_movie_neighbours, SPARSE_FEATURES_CONF),
        (
            content.content_recommendations,
            SPARSE_FEATURES_CONF | SMALL_TILES_CONF | NO_BROADCAST_CONF,
        ),
        (content.similar_movie_groups, SPARSE_FEATURES_CONF | SMALL_TILES_CONF),
        (content.feature_agreement, SPARSE_FEATURES_CONF | SMALL_TILES_CONF),
        (content.similar_titles_on_request, NO_BROADCAST_CONF),
        (preparation.combined_table_refresh, NO_BROADCAST_CONF),
        (collaborative.rating_biases, NO_BROADCAST_CONF),
    ],
    ids=lambda value: getattr(value, "__name__", "limits"),
)
def test_large_scale_strategies_match_reference_sql(
    spark, configured, odd_tables, query, limits
):
    with configured(limits):
        assert_matches_sql(query(spark, odd_tables), SQL_BY_QUERY[query], odd_tables)


@pytest.mark.parametrize(
    ("query", "histories"),
    [
        (content.approx_content_recommendations, "ratings"),
        (
            content.approx_similar_movies,
            "(SELECT movie_id AS customer_id, movie_id FROM movies)",
        ),
    ],
    ids=["customers", "movies"],
)
def test_approximate_top_k_has_high_but_imperfect_recall(
    spark, medium_tables, query, histories
):
    connection = connect_duckdb(medium_tables)
    approx_df = query(spark, medium_tables).toDF(
        "customer_id", "place", "movie_id", "score"
    )
    connection.register("found", approx_df.toArrow())
    actual_count, expected_count, max_score_error, recall = connection.sql(f"""
        WITH {content_sql.MODEL_CTES}, truth AS ({content_sql.rank_unseen_sql(histories)})
        SELECT count(DISTINCT (customer_id, movie_id)), (SELECT count(*) FROM truth WHERE rank <= 10),
               max(abs(found.score - truth.score)), avg((found.score >= last_score - 1e-6)::INT)
        FROM found JOIN truth USING (customer_id, movie_id)
        JOIN (SELECT customer_id, min(score) AS last_score FROM truth WHERE rank <= 10 GROUP BY 1) USING (customer_id)
    """).fetchall()[0]
    assert actual_count == expected_count
    assert max_score_error < 1e-9
    assert 0.9 <= recall < 1


def test_segments_separate_customers_who_prefer_rare_genres(spark):
    genres = [f"common{i % 92}" for i in range(184)] + [f"rare{i}" for i in range(8)]
    movies = spark.createDataFrame(
        [
            (movie_id, "", label, "", 1.0, 1.0, "A")
            for movie_id, label in enumerate(genres)
        ],
        MOVIES_SCHEMA,
    )
    ratings = spark.range(800).selectExpr(
        "id AS customer_id", "184 + id % 8 AS movie_id"
    )
    genre_segments = collect_rows(
        segment_customers(ratings, movies)
        .selectExpr("customer_id % 8", "segment")
        .distinct()
    )
    assert sorted(segment for _, segment in genre_segments) == list(range(8))


def test_segments_explain_variance_in_genre_preferences(spark, medium_tables):
    segments = (
        content.customer_segments(spark, medium_tables)
        .toPandas()
        .set_index("customer_id")
    )
    profiles = connect_duckdb(medium_tables).sql(content_sql.CUSTOMER_PROFILES).df()
    assert (
        segments.history_size.to_dict()
        == profiles.groupby("customer_id").history_size.first().to_dict()
    )
    genre_profiles = profiles[profiles.feature_group == "genre"].pivot(
        index="customer_id", columns="feature", values="value"
    )
    genre_profiles = genre_profiles.reindex(segments.index).fillna(0)
    within_cluster_sse = (
        np.square(
            genre_profiles - genre_profiles.groupby(segments.segment).transform("mean")
        )
        .to_numpy()
        .sum()
    )
    assert set(segments.segment) == set(range(8))
    assert (
        within_cluster_sse
        <= 0.6 * np.square(genre_profiles - genre_profiles.mean()).to_numpy().sum()
    )
