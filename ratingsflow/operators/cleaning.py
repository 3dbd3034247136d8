"""Clean and join the parsed title list and details export to build the staged catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from ratingsflow.functions.numbers import parse_number
from ratingsflow.functions.text import contains_any, empty_to_null, strip
from ratingsflow.operators.joins import join_lookup, join_many_to_many
from ratingsflow.operators.ordering import deduplicate_by_key
from ratingsflow.runtime import materialize

# Movies whose genres contain any of these keywords (case-insensitive) are excluded from the catalogue.
BLOCKED_KEYWORDS = ("experimental films", "sport", "unknown")

NUMERIC_FIELDS = ("budget", "popularity", "vote_average", "vote_count")
DECIMAL_COMMA_FIELDS = ("popularity",)

KEPT = "kept"
BLOCKED = "blocked_genre"


def coerce_numeric(
    df: DataFrame,
    columns: Sequence[str],
    decimal_comma_cols: Sequence[str] = DECIMAL_COMMA_FIELDS,
) -> DataFrame:
    """Parse string columns as numbers, replacing invalid and non-finite values with null."""
    return df.withColumns(
        {name: parse_number(col(name), name in decimal_comma_cols) for name in columns}
    )


def coerce_detail_numbers(details: DataFrame) -> DataFrame:
    """Parse the numeric fields of each record and count the non-null values that failed to parse."""

    def count_non_null() -> Column:
        return sum(isnotnull(name).cast("int") for name in NUMERIC_FIELDS)

    parsed = coerce_numeric(
        details.withColumn("given", count_non_null()), NUMERIC_FIELDS
    )
    return parsed.select(
        "record_no",
        *NUMERIC_FIELDS,
        (col("given") - count_non_null()).alias("unreadable_count"),
    )


def has_blocked_genre(keywords: Sequence[str] = BLOCKED_KEYWORDS) -> Column:
    """Check ``genres`` for keywords by substring match, so ``Transport`` is blocked too. Nulls are not blocked."""
    return contains_any("genres", keywords)


def match_titles(titles: DataFrame, details: DataFrame) -> DataFrame:
    """Join title lines to details records on exact title, keeping all pairs so ambiguous matches can be found."""
    lines = titles.select("line_no", "movie_id", "title")
    records = materialize(details.select("record_no", "title"))
    matches = join_many_to_many(lines, records, "title", "line_no", "record_no")
    return matches.select(
        "line_no", "record_no", "movie_id", "title", "match_count", "is_first"
    )


def get_first_successful_replies(replies: DataFrame) -> DataFrame:
    """Return the earliest reply for each record, ignoring failed calls."""
    return deduplicate_by_key(
        replies.where(isnotnull("reply")), ["record_no"], ["reply_no"]
    )


def build_catalog_candidates(
    titles: DataFrame,
    details: DataFrame,
    replies: DataFrame,
    blocked_keywords: Sequence[str] = BLOCKED_KEYWORDS,
) -> DataFrame:
    """Build one catalogue candidate per matched title, with its cleaning ``outcome``.

    Both sides are deduplicated to the first row per title before the join, which prevents fan-out on placeholder
    titles. The year is not part of the join key, so remakes collapse into one row. Missing genres are imputed from
    the first successful reply without validation and flagged in ``genres_filled``.
    """
    lines = deduplicate_by_key(titles.where(isnotnull("title")), ["title"], ["line_no"])
    records = deduplicate_by_key(
        details.where(isnotnull("title")), ["title"], ["record_no"]
    )
    predictions = get_first_successful_replies(replies).select(
        "record_no", empty_to_null(strip("reply")).alias("guess")
    )
    outcome = (
        when(isnull("release_year"), "no_year")
        .when(isnull("overview"), "no_overview")
        .when(has_blocked_genre(blocked_keywords), BLOCKED)
        .otherwise(KEPT)
    )
    candidates = (
        lines.join(records.hint("merge"), "title")
        .join(predictions.hint("merge"), "record_no", "left")
        .withColumns(
            {
                "genres_filled": isnull("genres") & isnotnull("guess"),
                "genres": coalesce("genres", "guess"),
            }
        )
        .withColumn("outcome", outcome)
    )
    return coerce_numeric(
        candidates.drop("guess"), ["budget", "vote_average", "vote_count"]
    )


def audit_title_lines(
    lines: DataFrame, titles: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Report whether each line of the title list is kept in the catalogue or, if not, why it is dropped."""
    outcomes = materialize(
        candidates.select(
            "title", col("line_no").alias("first_line_no"), "record_no", "outcome"
        )
    )
    outcome = (
        when(isnull("record_no"), "no_match")
        .when(col("line_no") > col("first_line_no"), "duplicate_title")
        .otherwise(col("outcome"))
    )
    parsed_lines = join_lookup(titles, outcomes, "title", "left").withColumn(
        "outcome", outcome
    )
    return (
        lines.select("line_no")
        .join(parsed_lines.hint("merge"), "line_no", "left")
        .select(
            "line_no",
            "movie_id",
            "title",
            "record_no",
            coalesce("outcome", lit("unreadable")).alias("outcome"),
        )
    )
