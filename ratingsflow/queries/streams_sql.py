"""DuckDB reference SQL for the output of the streaming jobs once all input is processed."""

from ratingsflow.queries.content_sql import (
    CUSTOMER_REQUEST_ANSWERS,
    MODEL_CTES,
    TITLE_REQUEST_ANSWERS,
    rank_unseen_sql,
)
from ratingsflow.queries.fragments_sql import MOVIE_GENRES, VALID_EVENTS

EVENT_STATUSES = """
SELECT DISTINCT event_id, movie_id, customer_id, rating, rated_at::DATE AS rating_date,
       CASE WHEN movie_id IS NULL THEN 'no_movie'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
            WHEN rated_at IS NULL THEN 'no_time'
            ELSE 'accepted' END AS status
FROM rating_feed"""

LATEST_LIVE_RATINGS = f"""
SELECT customer_id, movie_id, event_id, rating, rated_at::DATE AS rating_date FROM ({VALID_EVENTS})
QUALIFY row_number() OVER (PARTITION BY customer_id, movie_id ORDER BY rated_at DESC, event_id DESC) = 1"""

LIVE_MOVIE_STATS = f"""
SELECT movie_id, count(*) AS rating_count, count(event_id) AS feed_count, avg(rating) AS avg_rating
FROM (SELECT * FROM ratings UNION ALL BY NAME {VALID_EVENTS}) GROUP BY movie_id"""

DAILY_RATING_COUNTS = f"""
SELECT rated_at::DATE AS rating_date, rating, isodow(rated_at)::INT AS rating_weekday, count(*) AS rating_count,
       count(*) FILTER (received_at > rated_at + INTERVAL 24 HOURS) AS late_count
FROM ({VALID_EVENTS}) GROUP BY ALL"""

LIVE_GENRE_STATS = f"""
SELECT genre, count(*) AS rating_count, avg(rating) AS avg_rating, stddev_pop(rating) AS std_rating
FROM ({VALID_EVENTS}) JOIN ({MOVIE_GENRES}) USING (movie_id) GROUP BY genre"""

LIVE_CONTENT_RECOMMENDATIONS = f"""
WITH {MODEL_CTES},
live AS (SELECT customer_id, movie_id FROM ({VALID_EVENTS}) SEMI JOIN movies USING (movie_id)),
rated AS (SELECT * FROM live UNION ALL SELECT customer_id, movie_id FROM ratings SEMI JOIN live USING (customer_id))
SELECT * FROM ({rank_unseen_sql('rated')}) WHERE rank <= 10"""

REQUEST_REPLIES = f"""
SELECT request_id,
       CASE WHEN by_title IS NOT NULL THEN 'title'
            WHEN by_customer IS NOT NULL THEN 'customer' ELSE 'none' END AS basis,
       coalesce(by_title, by_customer, []) AS movie_ids
FROM rec_requests
LEFT JOIN (SELECT request_id, list(movie_id ORDER BY rank) AS by_title FROM ({TITLE_REQUEST_ANSWERS}) GROUP BY 1)
USING (request_id)
LEFT JOIN (SELECT request_id, list(movie_id ORDER BY rank) AS by_customer FROM ({CUSTOMER_REQUEST_ANSWERS}) GROUP BY 1)
USING (request_id)"""
