"""DuckDB reference SQL for the parsing, cleaning, join and merge queries."""

from ratingsflow.queries.fragments_sql import (
    IS_BLOCKED,
    LATEST_UPDATES,
    POPULARITY,
    RATING_DAY,
    VALID_EVENTS,
    calendar_columns_sql,
    finite_or_null_sql,
    parse_integer_sql,
    number,
    split_labels_sql,
    strip_sql,
    nan_to_null_sql,
)

_LATIN_1_LINE = """array_to_string(list_transform(
    regexp_extract_all(hex(line_bytes), '..'), lambda code: chr(('0x' || code)::INT)), '')"""

PARSED_TITLES = f"""
WITH decoded AS (SELECT line_no, {_LATIN_1_LINE} AS line FROM title_lines),
cut AS (SELECT line_no, string_split({strip_sql('line')}, ',') AS fields FROM decoded)
SELECT line_no, {parse_integer_sql('fields[1]')} AS movie_id, {parse_integer_sql('fields[2]', 'INT')} AS release_year,
       nullif(array_to_string(fields[3:], ','), '') AS title
FROM cut WHERE movie_id IS NOT NULL"""

PARSED_DETAILS = """
WITH cut AS (
    SELECT record_no, list_transform(
        regexp_extract_all(record_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) AS f
    FROM detail_records WHERE record_text <> '')
SELECT record_no, f[12] AS title, f[5] AS original_title, f[3] AS genres, f[6] AS overview, f[2] AS budget,
       f[7] AS popularity, f[8] AS production_companies, f[9] AS production_countries,
       f[13] AS vote_average, f[14] AS vote_count
FROM cut WHERE f[1] IS DISTINCT FROM 'detail_id'"""

DETAIL_NUMBERS = f"""
WITH numbers AS (
    SELECT record_no, {number('budget')} AS budget, {POPULARITY} AS popularity,
           {number('vote_average')} AS vote_average, {number('vote_count')} AS vote_count,
           list_count([d.budget, d.popularity, d.vote_average, d.vote_count]) AS given
    FROM ({PARSED_DETAILS}) d)
SELECT * EXCLUDE (given), (given - list_count([budget, popularity, vote_average, vote_count]))::INT AS unreadable_count
FROM numbers"""

_LOG_LINES = f"""
WITH trimmed AS (SELECT line_no, file_name, {strip_sql('line_text')} AS line FROM rating_log),
blocks AS (
    SELECT *, line LIKE '%:' AS is_header, string_split(line, ',') AS fields,
           max(line_no) FILTER (line LIKE '%:') OVER (PARTITION BY file_name ORDER BY line_no) AS header_no
    FROM trimmed),
headers AS (SELECT line_no AS header_no, {parse_integer_sql('line[:-2]')} AS movie_id FROM trimmed WHERE line LIKE '%:')
SELECT *, {parse_integer_sql('fields[1]')} AS customer_id, {parse_integer_sql('fields[2]', 'INT')} AS rating, fields[3] AS rating_date
FROM blocks LEFT JOIN headers USING (header_no)"""

PARSED_RATING_LOG = f"""
SELECT line_no, file_name, movie_id, customer_id, rating, rating_date FROM ({_LOG_LINES})
WHERE NOT is_header AND len(fields) = 3 AND movie_id IS NOT NULL AND customer_id IS NOT NULL AND rating IS NOT NULL"""

LOG_STATUS_COUNTS = f"""
SELECT file_name,
       CASE WHEN line = '' THEN 'blank'
            WHEN is_header AND movie_id IS NOT NULL THEN 'header'
            WHEN is_header THEN 'bad_header'
            WHEN movie_id IS NULL THEN 'no_movie'
            WHEN len(fields) <> 3 THEN 'field_count'
            WHEN customer_id IS NULL OR rating IS NULL THEN 'bad_number'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range'
            WHEN {RATING_DAY} IS NULL THEN 'bad_date'
            ELSE 'ok' END AS status,
       count(*) AS line_count, min(line_no) AS first_line_no
FROM ({_LOG_LINES}) GROUP BY ALL"""

TITLE_MATCHES = f"""
SELECT line_no, record_no, movie_id, title, count(*) OVER (PARTITION BY title) AS match_count,
       row_number() OVER (PARTITION BY title ORDER BY line_no, record_no) = 1 AS is_first
FROM ({PARSED_TITLES}) JOIN ({PARSED_DETAILS}) USING (title)"""

_FIRST_REPLIES = """
    SELECT record_no, min(reply_no) AS reply_no, arg_min(reply, reply_no) AS reply
    FROM genre_replies WHERE reply IS NOT NULL GROUP BY record_no"""

VALIDATED_REPLIES = f"""
WITH details AS ({PARSED_DETAILS}),
asked AS (
    SELECT record_no, reply_no, reply FROM details LEFT JOIN ({_FIRST_REPLIES}) USING (record_no)
    WHERE genres IS NULL AND overview IS NOT NULL),
proposed AS (
    SELECT record_no, unnest(string_split(reply, '|')) AS piece,
           generate_subscripts(string_split(reply, '|'), 1) AS place
    FROM asked),
known AS (
    SELECT record_no, {strip_sql('piece')} AS genre, min(place) AS place FROM proposed
    WHERE {strip_sql('piece')} IN (SELECT unnest({split_labels_sql('genres')}) FROM details) GROUP BY ALL),
filled AS (
    SELECT record_no, reply_no,
           coalesce(string_agg(genre, '|' ORDER BY place), CASE WHEN reply_no IS NOT NULL THEN 'Unknown' END) AS genres
    FROM asked LEFT JOIN known USING (record_no) GROUP BY record_no, reply_no)
SELECT *, CASE WHEN genres IS NULL THEN 'failed' WHEN genres = 'Unknown' THEN 'unknown' ELSE 'filled' END AS status
FROM filled"""

_FIRST_MATCHES = f"""
SELECT * REPLACE (coalesce(genres, nullif({strip_sql('reply')}, '')) AS genres)
FROM ({PARSED_TITLES}) JOIN ({PARSED_DETAILS}) USING (title) LEFT JOIN ({_FIRST_REPLIES}) USING (record_no)
QUALIFY row_number() OVER (PARTITION BY title ORDER BY line_no, record_no) = 1"""

CLEANED_CATALOG = f"""
SELECT movie_id, release_year, title, genres, {number('budget')} AS budget, popularity, production_companies,
       production_countries, {number('vote_average')} AS vote_average, {number('vote_count')} AS vote_count, overview
FROM ({_FIRST_MATCHES}) WHERE release_year IS NOT NULL AND overview IS NOT NULL AND NOT {IS_BLOCKED}"""

TITLE_LINE_OUTCOMES = f"""
SELECT l.line_no, t.movie_id, t.title, m.record_no,
       CASE WHEN t.movie_id IS NULL THEN 'unreadable'
            WHEN m.record_no IS NULL THEN 'no_match'
            WHEN m.line_no < l.line_no THEN 'duplicate_title'
            WHEN t.release_year IS NULL THEN 'no_year'
            WHEN m.overview IS NULL THEN 'no_overview'
            WHEN {IS_BLOCKED} THEN 'blocked_genre'
            ELSE 'kept' END AS outcome
FROM title_lines l
LEFT JOIN ({PARSED_TITLES}) t ON t.line_no = l.line_no
LEFT JOIN ({_FIRST_MATCHES}) m ON m.title = t.title"""

CATALOG_AFTER_CSV = f"""
SELECT movie_id, release_year, nullif(title, '') AS title, nullif(genres, '') AS genres, {finite_or_null_sql('budget')} AS budget,
       nullif(popularity, '') AS popularity, nullif(production_companies, '') AS production_companies,
       nullif(production_countries, '') AS production_countries, {finite_or_null_sql('vote_average')} AS vote_average,
       {finite_or_null_sql('vote_count')} AS vote_count, nullif(overview, '') AS overview
FROM movies"""


def prepare_catalog_sql(catalog: str, reference_catalog: str) -> str:
    """Return SQL that prepares ``catalog`` for modeling, with release year bins fitted on ``reference_catalog``."""
    return f"""
    WITH years AS (SELECT min(release_year)::DOUBLE AS lo, max(release_year)::DOUBLE AS hi FROM {reference_catalog}),
    periods AS (
        SELECT DISTINCT lo + i * (hi - lo) / 8 AS low, lo + (i + 1) * (hi - lo) / 8 AS high
        FROM years, range(8) steps(i))
    SELECT movie_id, title, genres, overview, {POPULARITY} AS popularity, {finite_or_null_sql('vote_average')} AS vote_average,
           {finite_or_null_sql('vote_count')} AS vote_count, trunc(low)::BIGINT || '-' || trunc(high)::BIGINT AS release_year_bins
    FROM {catalog} LEFT JOIN periods ON release_year = low OR (release_year > low AND release_year < high)"""


def _combined_table_sql(ratings: str, prepared_catalog: str) -> str:
    return f"""
    SELECT movie_id, customer_id, rating, {calendar_columns_sql('day')}, m.* EXCLUDE (movie_id)
    FROM (SELECT *, {RATING_DAY} AS day FROM {ratings}) JOIN ({prepared_catalog}) m USING (movie_id)"""


PREPARED_CATALOG = prepare_catalog_sql("movies", "movies")

COMBINED_TABLE = _combined_table_sql("ratings", PREPARED_CATALOG)

INGESTED_RATINGS = f"""
SELECT movie_id, customer_id, rating, rating_date FROM ({PARSED_RATING_LOG})
WHERE movie_id IN (SELECT movie_id FROM ({CLEANED_CATALOG}))"""

COMBINED_FROM_RAW = f"""
WITH cleaned AS ({CLEANED_CATALOG}) {_combined_table_sql(f'({PARSED_RATING_LOG})', prepare_catalog_sql('cleaned', 'cleaned'))}"""

EXTRACTED_ITEMS = f"""
WITH versions AS (
    SELECT movie_id, title, overview, genres, {finite_or_null_sql('vote_average')} AS vote_average,
           {finite_or_null_sql('vote_count')} AS vote_count, release_year_bins
    FROM rated_movies),
chosen AS (
    SELECT * FROM versions QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY title, overview, genres, vote_average, vote_count, release_year_bins) = 1)
SELECT * REPLACE (coalesce(overview, '') AS overview) FROM chosen"""

CURRENT_RATINGS = f"""
WITH candidates AS (
    SELECT customer_id, movie_id, rating, rated_at::DATE AS day, 'feed' AS origin, rated_at, event_id
    FROM ({VALID_EVENTS})
    UNION ALL
    SELECT customer_id, movie_id, rating, {RATING_DAY}, 'history', NULL, NULL FROM ratings)
SELECT customer_id, movie_id, rating, day AS rating_date, origin FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY customer_id, movie_id
    ORDER BY day DESC NULLS LAST, origin = 'feed' DESC, rated_at DESC, event_id DESC, rating DESC) = 1"""

MERGED_CATALOG = f"""
WITH merged AS (
    SELECT *, CASE WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'updated' ELSE 'inserted' END AS change_type
    FROM ({LATEST_UPDATES})
    UNION ALL
    SELECT *, 'kept' FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM movie_updates))
SELECT * REPLACE ({nan_to_null_sql('budget')} AS budget, {nan_to_null_sql('vote_average')} AS vote_average,
                  {nan_to_null_sql('vote_count')} AS vote_count)
FROM merged"""

REFRESHED_COMBINED_TABLE = f"""
WITH merged_catalog AS ({MERGED_CATALOG}),
all_ratings AS (
    SELECT * FROM ratings
    UNION ALL
    SELECT movie_id, customer_id, rating, strftime(rated_at, '%Y-%m-%d') FROM ({VALID_EVENTS}))
{_combined_table_sql('all_ratings', prepare_catalog_sql('merged_catalog', 'movies'))}"""
