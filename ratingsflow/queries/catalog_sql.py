"""DuckDB reference SQL for the catalog profiling and genre imputation queries."""

from ratingsflow.queries.content_sql import OVERVIEW_TFIDF
from ratingsflow.queries.fragments_sql import (
    IS_BLOCKED,
    NUMERIC_MOVIES,
    MOVIE_GENRES,
    strip_sql,
)
from ratingsflow.sources.tables import CATALOG_SCHEMA, column_names

_CHART_COLUMNS = ("release_year", "vote_average", "vote_count", "popularity")
_CHART_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name}::DOUBLE AS v FROM ({NUMERIC_MOVIES}) WHERE {name} IS NOT NULL"
    for name in _CHART_COLUMNS
)


def _column_profile_sql(name: str) -> str:
    zero_count = (
        f"count(*) FILTER ({name} = 0)"
        if name in (*_CHART_COLUMNS, "budget")
        else "NULL::BIGINT"
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS missing_count,
           100 * missing_count / nullif(row_count, 0) AS missing_pct, 100 * {zero_count} / nullif(row_count, 0) AS zero_pct
    FROM ({NUMERIC_MOVIES})"""


COLUMN_PROFILE = " UNION ALL ".join(
    map(_column_profile_sql, column_names(CATALOG_SCHEMA))
)

GENRE_VOCABULARY = f"""
SELECT genre, row_number() OVER (ORDER BY genre)::INT AS position, count(DISTINCT movie_id) AS movie_count,
       count(DISTINCT movie_id) FILTER (NOT {IS_BLOCKED}) AS kept_movie_count
FROM ({MOVIE_GENRES}) JOIN movies USING (movie_id) GROUP BY genre"""

TOP_GENRES = f"""
SELECT *, 100 * label_count / sum(label_count) OVER () AS share_pct
FROM (SELECT row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS rank, genre, count(*) AS label_count
      FROM ({MOVIE_GENRES}) GROUP BY genre)
WHERE rank <= 10"""

TOP_PRODUCERS = """
WITH producers AS (
    SELECT 'production_countries' AS column_name, production_countries AS producer FROM movies
    UNION ALL
    SELECT 'production_companies', production_companies FROM movies),
ranked AS (
    SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, producer)::INT AS rank,
           producer, count(*) AS movie_count
    FROM producers WHERE producer IS NOT NULL GROUP BY column_name, producer)
SELECT *, 100 * movie_count / sum(movie_count) OVER (PARTITION BY column_name) AS share_pct
FROM ranked WHERE rank <= 10"""

CATALOG_HISTOGRAMS = f"""
WITH measured AS ({_CHART_VALUES}),
ranges AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM measured GROUP BY ALL),
placed AS (
    SELECT column_name, v,
           CASE WHEN hi = lo THEN 0 ELSE least(floor(50 * (v - lo) / (hi - lo) + 1e-9), 49) END::INT AS bin_index
    FROM measured JOIN ranges USING (column_name))
SELECT column_name, bin_index, lo + bin_index * (hi - lo) / 50 AS bin_low,
       lo + (bin_index + 1) * (hi - lo) / 50 AS bin_high, count(v) AS movie_count
FROM (SELECT *, i::INT AS bin_index FROM ranges, range(50) bins(i) WHERE hi > lo OR i = 0)
LEFT JOIN placed USING (column_name, bin_index)
GROUP BY ALL"""


def _density_sql(
    values_sql: str, group_col: str, lower_bound: str, upper_bound: str
) -> str:
    return f"""
    WITH measured AS ({values_sql}),
    curves AS (
        SELECT {group_col}, {lower_bound} AS lo, {upper_bound} AS hi, stddev_samp(v) * count(*) ** -0.2 AS h
        FROM measured GROUP BY {group_col} HAVING count(DISTINCT v) > 1),
    grid AS (SELECT {group_col}, h, i::INT AS point_index, lo + i * (hi - lo) / 199 AS x
             FROM curves, range(200) points(i)),
    estimates AS (
        SELECT {group_col}, point_index, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
        FROM grid JOIN measured USING ({group_col}) GROUP BY ALL)
    SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM estimates"""


CATALOG_DENSITIES = _density_sql(_CHART_VALUES, "column_name", "min(v)", "max(v)")

_TOP_GENRE_POPULARITY = f"""
    SELECT genre, popularity AS v FROM ({MOVIE_GENRES}) JOIN ({NUMERIC_MOVIES}) USING (movie_id)
    WHERE popularity IS NOT NULL AND genre IN (SELECT genre FROM ({TOP_GENRES}))"""

GENRE_POPULARITY_DENSITY = _density_sql(
    _TOP_GENRE_POPULARITY, "genre", "-2::DOUBLE", "10::DOUBLE"
)

VOTE_BANDS = f"""
SELECT floor(vote_average)::BIGINT AS vote_band, count(*) AS movie_count, avg(popularity) AS avg_popularity,
       avg(vote_count) AS avg_vote_count
FROM ({NUMERIC_MOVIES}) WHERE vote_average IS NOT NULL GROUP BY ALL"""

NEAREST_GENRE_CENTROIDS = f"""
WITH weights AS ({OVERVIEW_TFIDF}),
carriers AS (SELECT *, count(*) OVER (PARTITION BY genre) AS n FROM (SELECT DISTINCT * FROM ({MOVIE_GENRES}))),
centroids AS (SELECT genre, term, sum(weight / n) AS mean FROM weights JOIN carriers USING (movie_id) GROUP BY ALL),
lengths AS (SELECT genre, sqrt(sum(mean * mean)) AS length FROM centroids GROUP BY genre),
closest AS (
    SELECT movie_id, genre, sum(weight * mean / length) AS cosine
    FROM weights JOIN centroids USING (term) JOIN lengths USING (genre) GROUP BY movie_id, genre
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY round(cosine, 9) DESC, genre) = 1)
SELECT movie_id, coalesce(genre, 'Unknown') AS predicted_genre, coalesce(cosine, 0) AS score
FROM movies LEFT JOIN closest USING (movie_id) WHERE genres IS NULL"""

GENRE_FILLED_CATALOG = f"""
WITH guesses AS (SELECT movie_id, {strip_sql('predicted_genre')} AS guess FROM ({NEAREST_GENRE_CENTROIDS}))
SELECT movies.* REPLACE (coalesce(genres, genre, 'Unknown') AS genres)
FROM movies LEFT JOIN guesses USING (movie_id)
LEFT JOIN (SELECT DISTINCT genre FROM ({MOVIE_GENRES})) ON genre = guess"""
