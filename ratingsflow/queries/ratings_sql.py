"""DuckDB reference SQL for the rating history queries."""

from itertools import combinations

from ratingsflow.queries.fragments_sql import (
    NUMERIC_MOVIES,
    MOVIE_GENRES,
    RATING_DAY,
    calendar_columns_sql,
)
from ratingsflow.sources.tables import COMBINED_SCHEMA, column_names

_DATED_RATINGS = f"SELECT movie_id, customer_id, rating, {calendar_columns_sql('day')} FROM (SELECT *, {RATING_DAY} AS day FROM ratings)"
_CUSTOMER_COUNTS = "SELECT customer_id, count(*) AS n FROM ratings GROUP BY customer_id"

RATING_COUNTS_BY_PERIOD = f"""
SELECT period, period_value, rating, count(*) AS rating_count
FROM (SELECT unnest(['year', 'month', 'weekday', 'is_weekday']) AS period, rating,
             unnest([rating_year, rating_month, rating_weekday, is_weekday::INT]) AS period_value
      FROM ({_DATED_RATINGS}) WHERE rating_year IS NOT NULL)
GROUP BY ALL"""

_RATING_PIVOT_COLUMNS = ", ".join(
    f"(sum(rating_count) FILTER (rating = {stars}))::BIGINT AS rating_{stars}"
    for stars in range(1, 6)
)

RATING_PIVOT = f"""
SELECT replace(period, 'is_weekday', 'day_type') AS period,
       CASE WHEN counts.period = 'is_weekday' THEN ['Weekend', 'Weekday'][period_value + 1]
            ELSE period_value::VARCHAR END AS period_label,
       {_RATING_PIVOT_COLUMNS}, (sum(rating_count) FILTER (rating NOT BETWEEN 1 AND 5))::BIGINT AS rating_other
FROM ({RATING_COUNTS_BY_PERIOD}) counts GROUP BY 1, 2"""


def _column_summary_sql(name: str) -> str:
    quartiles = ", ".join(
        f"list(v ORDER BY v NULLS LAST)[floor({percentile} / 100 * (count(v) - 1) + 0.5)::BIGINT + 1] AS p{percentile}"
        for percentile in (25, 50, 75)
    )
    return f"""
    SELECT '{name}' AS column_name, count(v) AS value_count, count(*) - count(v) AS null_count, avg(v) AS mean,
           stddev_samp(v) AS std, min(v) AS min_value, {quartiles}, max(v) AS max_value
    FROM (SELECT {name}::BIGINT AS v FROM ({_DATED_RATINGS}))"""


RATING_SUMMARY = " UNION ALL ".join(
    map(_column_summary_sql, column_names(COMBINED_SCHEMA)[:7])
)

CUSTOMER_ACTIVITY = """
SELECT customer_id, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count
FROM ratings GROUP BY customer_id"""

ACTIVITY_SUMMARY = f"""
WITH counts AS ({_CUSTOMER_COUNTS})
SELECT count(*) AS customer_count, min(n) AS min_count, max(n) AS max_count, avg(n) AS mean_count,
       median(n::DOUBLE) AS median_count,
       (SELECT n FROM counts GROUP BY n ORDER BY count(*) DESC, n LIMIT 1) AS mode_count
FROM counts"""

ACTIVITY_HISTOGRAM = f"""
WITH counts AS ({_CUSTOMER_COUNTS}),
edges AS (
    SELECT i, lo, hi, hi / lo > 100 AS log_scale,
           round(CASE WHEN hi / lo > 100 THEN lo * (hi / lo) ** (i / 10) ELSE lo + i * (hi - lo) / 10 END, 6) AS low
    FROM (SELECT min(n) AS lo, max(n) AS hi FROM counts), range(11) steps(i)),
bins AS (SELECT *, lead(low) OVER (ORDER BY i) AS high FROM edges QUALIFY i < 10 AND (lo < hi OR i = 0))
SELECT i::INT AS bin_index, floor(low)::BIGINT || '-' || floor(high)::BIGINT AS bin_label, log_scale,
       count(*) FILTER (lo = hi OR (n > low AND n <= high)) AS customer_count,
       100 * customer_count / count(*) AS customer_pct
FROM bins, counts GROUP BY 1, 2, 3"""

ACTIVITY_CONCENTRATION = f"""
WITH placed AS (
    SELECT n, (100 * (row_number() OVER (ORDER BY n DESC, customer_id) - 1) // count(*) OVER () + 1)::INT AS percentile
    FROM ({_CUSTOMER_COUNTS}))
SELECT percentile, count(*) AS customer_count, sum(n)::BIGINT AS rating_count, min(n) AS min_count,
       100 * sum(sum(n)) OVER (ORDER BY percentile) / sum(sum(n)) OVER () AS cumulative_pct
FROM placed GROUP BY percentile"""

MOVIE_RATING_STATS = """
SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id"""

MEASURE_CORRELATIONS = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS movie_count,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM ({NUMERIC_MOVIES}) LEFT JOIN ({MOVIE_RATING_STATS}) USING (movie_id)
    WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(
        ["avg_rating", "popularity", "rating_count", "vote_average", "vote_count"], 2
    )
)

GENRE_RATING_STATS = f"""
SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS rank, count(*) AS rating_count,
       avg(rating) AS avg_rating, stddev_pop(rating) AS std_rating
FROM ratings JOIN ({MOVIE_GENRES}) USING (movie_id) GROUP BY genre"""

GENRE_LEADERBOARD = f"""
SELECT genre, row_number() OVER (ORDER BY round(avg_rating, 9) DESC, genre)::INT AS rank, rating_count, avg_rating,
       (SELECT avg(rating) FROM ratings) AS overall_avg
FROM ({GENRE_RATING_STATS}) WHERE rating_count > 1000"""

GENRE_TRENDS = f"""
WITH yearly AS (
    SELECT genre, rating_year, count(*) AS rating_count, avg(rating) AS avg_rating
    FROM ({_DATED_RATINGS}) JOIN ({MOVIE_GENRES}) USING (movie_id) WHERE rating_year IS NOT NULL GROUP BY ALL)
SELECT this.*, 100 * this.rating_count / sum(this.rating_count) OVER (PARTITION BY this.rating_year) AS share_pct,
       100 * (this.rating_count - previous.rating_count) / previous.rating_count AS growth_pct
FROM yearly this
LEFT JOIN yearly previous ON previous.genre = this.genre AND previous.rating_year = this.rating_year - 1"""

CATALOG_RATING_GAPS = """
SELECT movie_id, CASE WHEN m.movie_id IS NULL THEN 'uncatalogued' ELSE 'unrated' END AS status, title,
       count(rating) AS rating_count, count(DISTINCT customer_id) AS customer_count
FROM ratings r FULL JOIN movies m USING (movie_id) WHERE m.movie_id IS NULL OR r.movie_id IS NULL GROUP BY ALL"""

COMBINED_NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({name} IS NULL OR (typeof({name}) = 'DOUBLE' AND {name}::VARCHAR LIKE '%nan'))
           AS missing_count
    FROM rated_movies""" for name in column_names(COMBINED_SCHEMA))

MOST_RATED_BY_YEAR = f"""
SELECT rating_year,
       row_number() OVER (PARTITION BY rating_year ORDER BY count(*) DESC, movie_id)::INT AS rank, movie_id,
       count(*) AS count_estimate
FROM ({_DATED_RATINGS}) WHERE rating_year IS NOT NULL GROUP BY rating_year, movie_id QUALIFY rank <= 20"""

EXACT_DISTINCT_RATERS = f"""
SELECT genre, period, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, unnest([lpad(rating_year::VARCHAR, 4, '0'), 'all']) AS period FROM ({_DATED_RATINGS}))
JOIN ({MOVIE_GENRES}) USING (movie_id)
WHERE period IS NOT NULL GROUP BY ALL"""
