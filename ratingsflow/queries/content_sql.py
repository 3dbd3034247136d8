"""DuckDB reference SQL for the content queries. Scores all pairs, so it is only suitable for small tables."""

from ratingsflow.queries.collaborative_sql import SPLIT_RATINGS, sample_customers_sql
from ratingsflow.queries.fragments_sql import LATEST_UPDATES, split_labels_sql
from ratingsflow.queries.preparation_sql import (
    EXTRACTED_ITEMS,
    PREPARED_CATALOG,
    prepare_catalog_sql,
)


def feature_ctes(fit_sql: str, transform_sql: str = "SELECT * FROM fitted") -> str:
    """Build CTEs that fit a feature space on ``fit_sql`` and encode the ``transform_sql`` movies as ``features``."""

    def tokens_sql(movies_table: str) -> str:
        return rf"""
        SELECT movie_id, 'genre' AS feature_group, unnest({split_labels_sql('lower(genres)')}) AS feature FROM {movies_table}
        UNION ALL
        SELECT movie_id, 'overview', unnest(regexp_extract_all(lower(overview), '[\pL\pN_]{{2,}}')) FROM {movies_table}
        UNION ALL
        SELECT movie_id, 'year', coalesce(release_year_bins, 'missing') FROM {movies_table}"""

    def votes_sql(movies_table: str) -> str:
        return f"""
        SELECT movie_id, 'vote_avg' AS feature_group, vote_average AS x FROM {movies_table}
        UNION ALL
        SELECT movie_id, 'vote_count', CASE WHEN vote_count >= 0 THEN ln(1 + vote_count) END FROM {movies_table}"""

    return f"""
    fitted AS ({fit_sql}),
    encoded AS ({transform_sql}),
    defaults(feature_group, place, weight) AS (
        VALUES ('genre', 1, 0.3::DOUBLE), ('overview', 2, 0.3), ('vote_avg', 3, 0.2),
               ('vote_count', 4, 0.1), ('year', 5, 0.1)),
    counted AS (
        SELECT feature_group, feature, count(*) AS total_count, count(DISTINCT movie_id) AS movie_count,
               ln((1 + (SELECT count(*) FROM fitted)) / (1 + count(DISTINCT movie_id))) + 1 AS idf
        FROM ({tokens_sql('fitted')})
        WHERE feature_group <> 'overview' OR feature NOT IN (SELECT word FROM stop_words)
        GROUP BY feature_group, feature),
    vocabulary AS (
        SELECT *, row_number() OVER (PARTITION BY feature_group ORDER BY total_count DESC, feature)::INT AS rank
        FROM counted QUALIFY feature_group <> 'overview' OR rank <= 30),
    positions AS (
        SELECT feature_group, feature,
               row_number() OVER (ORDER BY place, place = 5 AND feature = 'missing', feature)::INT - 1 AS position
        FROM (SELECT feature_group, feature FROM vocabulary
              UNION ALL VALUES ('vote_avg', 'vote_avg'), ('vote_count', 'vote_count'))
        JOIN defaults USING (feature_group)),
    raw_weights AS (
        SELECT movie_id, feature_group, feature, count(*) * any_value(idf) AS raw
        FROM ({tokens_sql('encoded')}) JOIN vocabulary USING (feature_group, feature) GROUP BY ALL),
    scaled AS (
        SELECT movie_id, feature_group, coalesce(CASE WHEN hi > lo THEN (x - lo) / (hi - lo) END, 0) AS value
        FROM ({votes_sql('encoded')})
        LEFT JOIN (SELECT feature_group, min(x) AS lo, max(x) AS hi FROM ({votes_sql('fitted')}) GROUP BY ALL)
        USING (feature_group)),
    features AS (
        SELECT movie_id, feature_group, feature, position, value
        FROM (SELECT movie_id, feature_group, feature,
                     raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id, feature_group)) AS value
              FROM raw_weights
              UNION ALL
              SELECT movie_id, feature_group, feature_group, value FROM scaled WHERE value <> 0)
        JOIN positions USING (feature_group, feature))"""


_COSINE_CTES = """
    units AS (
        SELECT movie_id, feature_group, position,
               value / sqrt(sum(value * value) OVER (PARTITION BY movie_id, feature_group)) AS value
        FROM features),
    shared AS (
        SELECT x.movie_id AS a, y.movie_id AS b, x.feature_group, sum(x.value * y.value) AS cosine
        FROM units x JOIN units y USING (position) GROUP BY ALL),
    cosines AS (
        SELECT a, b, feature_group, coalesce(cosine, 0) AS cosine
        FROM (SELECT x.movie_id AS a, y.movie_id AS b, feature_group FROM encoded x, encoded y, defaults)
        LEFT JOIN shared USING (a, b, feature_group)),
    similarity AS (
        SELECT a, b, sum(weight * cosine) AS score FROM cosines JOIN defaults USING (feature_group) GROUP BY ALL)"""

_FEATURE_CTES = feature_ctes(PREPARED_CATALOG)
MODEL_CTES = f"{_FEATURE_CTES}, {_COSINE_CTES}"


def _neighbours_sql(similarity_table: str, partition_keys: str = "a") -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY {partition_keys} ORDER BY round(score, 9) DESC, b)::INT AS rank
    FROM {similarity_table} WHERE a <> b"""


def _history_sql(ratings_table: str) -> str:
    return f"SELECT DISTINCT customer_id, movie_id FROM {ratings_table} WHERE movie_id IN (SELECT movie_id FROM encoded)"


def rank_unseen_sql(ratings_table: str, similarity_table: str = "similarity") -> str:
    """Build SQL ranking each customer's unseen movies by mean similarity to their history. Requires ``MODEL_CTES``."""
    return f"""
    WITH history AS ({_history_sql(ratings_table)}),
    scores AS (SELECT customer_id, b AS movie_id, avg(score) AS score
               FROM history JOIN {similarity_table} ON a = movie_id GROUP BY 1, 2)
    SELECT customer_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
           movie_id, score
    FROM scores ANTI JOIN history USING (customer_id, movie_id)"""


def _agreement_sql(ratings_table: str, customers_sql: str) -> str:
    return f"""
    WITH history AS (SELECT * FROM ({_history_sql(ratings_table)}) SEMI JOIN ({customers_sql}) USING (customer_id)),
    scores AS (
        SELECT feature_group, customer_id, b AS movie_id, avg(cosine) AS score
        FROM history JOIN cosines ON a = movie_id GROUP BY 1, 2, 3),
    figures AS (
        SELECT feature_group, customer_id, list_avg(max(score, 5)) AS figure
        FROM scores ANTI JOIN history USING (customer_id, movie_id) GROUP BY ALL)
    SELECT feature_group, count(figure) AS customer_count, coalesce(avg(figure), 0) AS agreement
    FROM defaults LEFT JOIN figures USING (feature_group) GROUP BY ALL"""


def _calibrated_weights_sql(ratings_table: str, customers_sql: str) -> str:
    return f"""
    SELECT feature_group, customer_count, agreement,
           coalesce(agreement / nullif(sum(agreement) OVER (), 0), weight) AS weight
    FROM ({_agreement_sql(ratings_table, customers_sql)}) JOIN defaults USING (feature_group)"""


GENRE_TFIDF = f"""
WITH {_FEATURE_CTES} SELECT movie_id, feature AS genre, value AS weight FROM features WHERE feature_group = 'genre'"""

OVERVIEW_VOCABULARY = f"""
WITH {_FEATURE_CTES}
SELECT feature AS term, rank, total_count, movie_count, idf FROM vocabulary WHERE feature_group = 'overview'"""

OVERVIEW_TFIDF = f"""
WITH {_FEATURE_CTES} SELECT movie_id, feature AS term, value AS weight FROM features WHERE feature_group = 'overview'"""

SCALED_VOTES = f"""
WITH {_FEATURE_CTES}
SELECT movie_id, max(value) FILTER (feature_group = 'vote_avg') AS vote_avg_scaled,
       max(value) FILTER (feature_group = 'vote_count') AS vote_count_scaled
FROM scaled GROUP BY movie_id"""

MOVIE_FEATURES = f"WITH {_FEATURE_CTES} SELECT * FROM features"

_PREPARED_UPDATES = prepare_catalog_sql(f"({LATEST_UPDATES})", "movies")

UPDATED_MOVIE_FEATURES = (
    f"WITH {feature_ctes(PREPARED_CATALOG, _PREPARED_UPDATES)} SELECT * FROM features"
)

CUSTOMER_PROFILES = f"""
WITH {_FEATURE_CTES},
history AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS history_size FROM ({_history_sql('ratings')}))
SELECT customer_id, feature_group, feature, sum(value) / history_size AS value, history_size
FROM history JOIN features USING (movie_id) GROUP BY customer_id, feature_group, feature, history_size"""

SIMILAR_MOVIES = f"""
WITH {MODEL_CTES}
SELECT a AS movie_id, rank, b AS similar_movie_id, title AS similar_title, score
FROM ({_neighbours_sql('similarity')}) JOIN encoded ON encoded.movie_id = b WHERE rank <= 10"""

SIMILAR_MOVIES_BY_PROFILE = f"""
WITH {MODEL_CTES},
changes AS (
    SELECT profile_name, feature_group, arg_max(weight, update_no) AS changed
    FROM weight_updates WHERE isfinite(weight) GROUP BY ALL),
weights AS (
    SELECT profile_name, feature_group, coalesce(changed, weight) AS weight
    FROM (SELECT DISTINCT profile_name, defaults.* FROM weight_updates, defaults)
    LEFT JOIN changes USING (profile_name, feature_group)),
rescored AS (
    SELECT profile_name, a, b, sum(weight * cosine) AS score
    FROM cosines JOIN weights USING (feature_group) GROUP BY ALL)
SELECT profile_name, a AS movie_id, rank, b AS similar_movie_id, score
FROM ({_neighbours_sql('rescored', 'profile_name, a')}) WHERE rank <= 10"""

NEAR_REPEAT_GROUPS = f"""
WITH RECURSIVE links AS (WITH {MODEL_CTES} SELECT a, b FROM similarity WHERE a <> b AND round(score, 9) >= 0.95),
reached(movie_id, other) AS (
    SELECT movie_id, movie_id FROM movies UNION SELECT movie_id, b FROM reached JOIN links ON a = other)
SELECT movie_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY movie_id"""

_CATALOG_WITH_NEW_MOVIES = f"""
    SELECT * FROM fitted
    UNION ALL
    SELECT * FROM ({_PREPARED_UPDATES}) WHERE movie_id NOT IN (SELECT movie_id FROM movies)"""

NEIGHBOURS_WITH_NEW_MOVIES = f"""
WITH {feature_ctes(PREPARED_CATALOG, _CATALOG_WITH_NEW_MOVIES)}, {_COSINE_CTES}
SELECT a AS movie_id, rank, b AS similar_movie_id, score, a NOT IN (SELECT movie_id FROM movies) AS is_new
FROM ({_neighbours_sql('similarity')}) WHERE rank <= 10"""

CONTENT_RECOMMENDATIONS = f"""
WITH {MODEL_CTES}
SELECT customer_id, rank, movie_id, title, score FROM ({rank_unseen_sql('ratings')}) JOIN movies USING (movie_id)
WHERE rank <= 10"""

_TITLE_REQUESTS = "rec_requests JOIN (SELECT title, min(movie_id) AS named FROM movies GROUP BY title) USING (title)"
_REQUESTERS_RATINGS = (
    "(SELECT * FROM ratings SEMI JOIN rec_requests USING (customer_id))"
)

TITLE_REQUEST_ANSWERS = f"""
WITH {MODEL_CTES},
asked AS (SELECT request_id, named AS a, coalesce(top_n, 10) AS length FROM {_TITLE_REQUESTS})
SELECT request_id, rank, a AS query_movie_id, b AS movie_id, title, score,
       max(cosine) FILTER (feature_group = 'genre') AS genre_cosine,
       max(cosine) FILTER (feature_group = 'overview') AS overview_cosine,
       max(cosine) FILTER (feature_group = 'vote_avg') AS vote_avg_cosine,
       max(cosine) FILTER (feature_group = 'vote_count') AS vote_count_cosine,
       max(cosine) FILTER (feature_group = 'year') AS year_cosine
FROM asked JOIN ({_neighbours_sql('similarity')}) USING (a) JOIN cosines USING (a, b) JOIN movies ON movies.movie_id = b
WHERE rank <= length GROUP BY ALL"""

CUSTOMER_REQUEST_ANSWERS = f"""
WITH {MODEL_CTES}
SELECT request_id, rank, customer_id, movie_id, movies.title, score
FROM rec_requests JOIN ({rank_unseen_sql(_REQUESTERS_RATINGS)}) USING (customer_id) JOIN movies USING (movie_id)
WHERE rank <= coalesce(top_n, 10)"""

REQUEST_SCORE_BREAKDOWN = f"""
WITH {MODEL_CTES}
SELECT request_id, feature_group, customer_id, named AS movie_id, bool_or(a = b) AS already_rated,
       avg(cosine) AS mean_cosine, avg(cosine * weight) AS contribution
FROM {_TITLE_REQUESTS}
JOIN ({_history_sql('ratings')}) history USING (customer_id)
JOIN cosines ON a = history.movie_id AND b = named
JOIN defaults USING (feature_group)
GROUP BY ALL"""

FEATURE_AGREEMENT = f"WITH {MODEL_CTES} SELECT * FROM ({_agreement_sql('ratings', sample_customers_sql('ratings', 100))})"

CALIBRATED_WEIGHTS = f"WITH {MODEL_CTES} {_calibrated_weights_sql('ratings', 'SELECT customer_id FROM ratings')}"

_TRAINING_ROWS = "(SELECT * FROM sides WHERE split = 'train')"


def _holdout_quality_sql(weights_sql: str) -> str:
    return f"""
WITH {MODEL_CTES},
sides AS ({SPLIT_RATINGS}),
rescored AS (
    SELECT a, b, sum(weight * cosine) AS score FROM cosines JOIN ({weights_sql}) USING (feature_group) GROUP BY ALL),
targets AS ({_history_sql("(SELECT * FROM sides WHERE split = 'test')")}),
lists AS (
    SELECT *, (customer_id, movie_id) IN (SELECT (customer_id, movie_id) FROM targets) AS hit
    FROM ({rank_unseen_sql(_TRAINING_ROWS, "rescored")})
    JOIN (SELECT customer_id, count(*) AS wanted FROM targets GROUP BY ALL) USING (customer_id)
    WHERE rank <= 10),
cutoffs(cutoff) AS (VALUES (1), (5), (10)),
customers AS (
    SELECT cutoff, customer_id, wanted, count(*) FILTER (hit) AS hits
    FROM lists JOIN cutoffs ON rank <= cutoff GROUP BY ALL)
SELECT cutoff, count(customer_id) AS customer_count, coalesce(sum(hits), 0)::BIGINT AS hit_count,
       avg(hits / cutoff) AS mean_precision, avg(hits / wanted) AS mean_recall, avg((hits > 0)::INT) AS hit_rate,
       (SELECT count(DISTINCT movie_id) FROM lists WHERE rank <= cutoff) AS movies_covered
FROM cutoffs LEFT JOIN customers USING (cutoff) GROUP BY cutoff"""


CONTENT_HOLDOUT_QUALITY = _holdout_quality_sql("SELECT * FROM defaults")

CALIBRATED_HOLDOUT_QUALITY = _holdout_quality_sql(
    _calibrated_weights_sql(_TRAINING_ROWS, "SELECT customer_id FROM ratings")
)

WEIGHTING_COMPARISON = f"""
SELECT 'default' AS weighting, * FROM ({CONTENT_HOLDOUT_QUALITY}) WHERE cutoff = 10
UNION ALL SELECT 'calibrated', * FROM ({CALIBRATED_HOLDOUT_QUALITY}) WHERE cutoff = 10"""

TRAINED_NEIGHBOURS = f"""
WITH {feature_ctes(EXTRACTED_ITEMS)}, {_COSINE_CTES},
weights AS ({_calibrated_weights_sql('rated_movies', sample_customers_sql('rated_movies', 50))}),
rescored AS (SELECT a, b, sum(weight * cosine) AS score FROM cosines JOIN weights USING (feature_group) GROUP BY ALL)
SELECT a AS movie_id, rank, b AS similar_movie_id, title AS similar_title, score
FROM ({_neighbours_sql('rescored')}) JOIN encoded ON encoded.movie_id = b WHERE rank <= 5"""

RECOMMENDATIONS_BY_PROFILE = f"""
WITH {feature_ctes(EXTRACTED_ITEMS)}, {_COSINE_CTES},
saved AS ({_calibrated_weights_sql('rated_movies', sample_customers_sql('rated_movies', 50))}),
changes AS (
    SELECT profile_name, feature_group, arg_max(weight, update_no) AS changed
    FROM weight_updates WHERE isfinite(weight) GROUP BY ALL),
rescored AS (
    SELECT profile_name, a, b, sum(coalesce(changed, weight) * cosine) AS score
    FROM (SELECT DISTINCT profile_name, saved.* FROM weight_updates, saved)
    LEFT JOIN changes USING (profile_name, feature_group) JOIN cosines USING (feature_group) GROUP BY ALL),
history AS ({_history_sql('rated_movies')}),
scores AS (SELECT profile_name, customer_id, b AS movie_id, avg(score) AS score
           FROM history JOIN rescored ON a = movie_id GROUP BY 1, 2, 3)
SELECT profile_name, customer_id,
       row_number() OVER (PARTITION BY profile_name, customer_id ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
       movie_id, title, score
FROM scores ANTI JOIN history USING (customer_id, movie_id) JOIN encoded USING (movie_id) QUALIFY rank <= 10"""

SAMPLED_TITLE_NEIGHBOURS = f"""
WITH pick AS (
    SELECT movie_id, title FROM ({EXTRACTED_ITEMS}) WHERE title IS NOT NULL
    ORDER BY md5('42:' || title), movie_id LIMIT 1)
SELECT * FROM pick JOIN ({TRAINED_NEIGHBOURS}) USING (movie_id)"""
