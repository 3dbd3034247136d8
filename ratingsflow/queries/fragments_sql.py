"""DuckDB SQL fragments shared by the reference queries."""

WHITE_SPACE = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def strip_sql(expr: str) -> str:
    return f"trim({expr}, {WHITE_SPACE})"


def parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    is_integer = f"regexp_full_match({strip_sql(expr)}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast({strip_sql(expr)} AS {data_type}) END"


def finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def nan_to_null_sql(expr: str) -> str:
    """Convert NaN to NULL. Avoids ``isnan``, which DuckDB evaluates from Parquet statistics that exclude NaN."""
    return f"CASE WHEN isfinite({expr}) OR isinf({expr}) THEN {expr} END"


def number(expr: str) -> str:
    is_numeric = f"regexp_full_match({strip_sql(expr)}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_numeric} THEN {finite_or_null_sql(f'try_cast({strip_sql(expr)} AS DOUBLE)')} END"


def split_labels_sql(expr: str) -> str:
    return f"list_filter(string_split({expr}, '|'), lambda piece: piece <> '')"


def calendar_columns_sql(date_expr: str) -> str:
    return (
        f"month({date_expr})::INT AS rating_month, year({date_expr})::INT AS rating_year, "
        f"isodow({date_expr})::INT AS rating_weekday, isodow({date_expr}) < 5 AS is_weekday"
    )


POPULARITY = number("replace(popularity, ',', '.')")
IS_BLOCKED = (
    "coalesce(regexp_matches(lower(genres), 'experimental films|sport|unknown'), false)"
)
RATING_DAY = """CASE WHEN regexp_full_match(rating_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND rating_date >= '0001'
    THEN try_cast(rating_date AS DATE) END"""

MOVIE_GENRES = (
    f"SELECT movie_id, unnest({split_labels_sql('genres')}) AS genre FROM movies"
)
NUMERIC_MOVIES = f"""
    SELECT * REPLACE ({finite_or_null_sql('budget')} AS budget, {POPULARITY} AS popularity,
                      {finite_or_null_sql('vote_average')} AS vote_average, {finite_or_null_sql('vote_count')} AS vote_count)
    FROM movies"""
VALID_EVENTS = """
    SELECT DISTINCT * FROM rating_feed
    WHERE movie_id IS NOT NULL AND customer_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 1 AND 5"""
LATEST_UPDATES = """
    SELECT * EXCLUDE (update_no) FROM movie_updates
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY update_no DESC) = 1"""
