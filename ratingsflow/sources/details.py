"""Parser for the movie details export: semicolon-delimited records whose quoted fields may span lines."""

from __future__ import annotations

import csv
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from ratingsflow.functions.text import empty_to_null
from ratingsflow.functions.vectors import collect_ordered_list
from ratingsflow.operators.ordering import (
    forward_fill,
    with_chunk_id,
    with_exclusive_cumsum,
)
from ratingsflow.runtime import stage
from ratingsflow.sources.text_lines import read_numbered_lines

logger = logging.getLogger(__name__)

# The fields of the export, in file order.
EXPORT_FIELDS = (
    "detail_id",
    "budget",
    "genres",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "runtime",
    "title",
    "vote_average",
    "vote_count",
)

# The fields used to build the catalog.
CATALOG_FIELDS = (
    "title",
    "original_title",
    "genres",
    "overview",
    "budget",
    "popularity",
    "production_companies",
    "production_countries",
    "vote_average",
    "vote_count",
)

# Possessive quantifiers prevent backtracking, which keeps matching linear and avoids stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_OPEN_QUOTE_PATTERN = f'"{_QUOTED_TEXT_PATTERN}'
_FIELD_PATTERN = rf'({_OPEN_QUOTE_PATTERN}"(?=;)|[^;]*+);'
_ENDS_IN_QUOTES_PATTERN = (
    rf'^(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^;]*+;)*+{_OPEN_QUOTE_PATTERN}\z'
)
_HEADER_PATTERN = r'^("?)detail_id\1(;|\z)'


def parse_details(
    records: DataFrame,
    columns: Sequence[str] = CATALOG_FIELDS,
    field_order: Sequence[str] = EXPORT_FIELDS,
) -> DataFrame:
    """Parse ``record_no, record_text`` into ``record_no`` and the selected columns, as unquoted strings.

    Headers and empty records are dropped. Empty and missing fields are null, and extra fields are ignored.
    Values are otherwise unchanged, and a backslash is a literal character.
    """
    text = col("record_text")
    fields = regexp_extract_all(concat(text, lit(";")), lit(_FIELD_PATTERN), 1)
    # The explode blocks predicate pushdown, so a downstream filter on a field cannot make Spark split each record twice.
    split_df = records.where((text != "") & ~text.rlike(_HEADER_PATTERN)).select(
        "record_no", explode(array(fields)).alias("fields")
    )
    return split_df.select(
        "record_no",
        *(
            _unquote(get("fields", field_order.index(name))).alias(name)
            for name in columns
        ),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return empty_to_null(
        when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
    )


def read_details(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str] = CATALOG_FIELDS,
) -> DataFrame:
    """Read export files, selecting ``columns`` by header name. The header counts as record 1.

    A record with an unclosed quote is terminated at the end of its line and kept, and a warning is logged.
    """
    lines = read_numbered_lines(spark, paths)
    headers = (
        lines.where("starts_file")
        .select(_strip_carriage_return(col("line_text")))
        .distinct()
        .take(2)
    )
    if len(headers) != 1:
        raise ValueError(
            f"The details export at {paths} needs one header, the same in every file"
        )
    header = headers[0][0]
    field_order = next(csv.reader([header], delimiter=";"))
    if missing := [name for name in columns if name not in field_order]:
        raise ValueError(
            f"The details export at {paths} lacks the columns {', '.join(missing)}"
        )
    records = stage(assemble_records(lines).where(col("record_text") != header))
    malformed_df = records.where(col("record_text").rlike(_ENDS_IN_QUOTES_PATTERN))
    malformed_count, first_record_no = malformed_df.agg(
        count("*"), F.min("record_no")
    ).first()
    if malformed_count:
        logger.warning(
            "%d records of %s have an unclosed quote; the first is record %d",
            malformed_count,
            paths,
            first_record_no,
        )
    return parse_details(records, columns, field_order)


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble numbered lines into ``record_no, record_text`` rows.

    Spark's ``multiLine`` CSV mode reads each file in a single task. To parallelize, each line is instead evaluated
    independently: does it end inside quotes if it starts outside them, and if it starts inside? Equal results
    reset the quote state to a known value; different results preserve or toggle it. The state after any line is
    therefore the value at the last reset, adjusted by the parity of the toggles since.
    """
    line = col("line_text")
    can_continue = coalesce("closes_later", lit(False))
    opens_quote = line.rlike(_ENDS_IN_QUOTES_PATTERN) & can_continue
    stays_quoted = when(col("starts_file"), opens_quote).otherwise(
        concat(lit('"'), line).rlike(_ENDS_IN_QUOTES_PATTERN) & can_continue
    )
    transitions_df = _with_quote_lookahead(with_chunk_id(lines, "line_no")).withColumns(
        {
            "opens": opens_quote,
            "fixes": opens_quote == stays_quoted,
            "flips": (opens_quote & ~stays_quoted).cast("int"),
        }
    )
    toggle_counts_df = with_exclusive_cumsum(
        transitions_df, ["line_no"], "flips", "flips_before"
    )
    has_odd_parity = (col("flips_before") + col("flips")) % 2 == 1
    anchored_df = toggle_counts_df.withColumn("anchor", col("opens") != has_odd_parity)
    filled_df = forward_fill(
        anchored_df, "file_name", "line_no", "fixes", "anchor", "last_anchor"
    )
    boundaries_df = filled_df.select(
        "line_no",
        "file_name",
        "line_text",
        (col("last_anchor") == has_odd_parity).cast("int").alias("ends"),
    )
    return (
        with_exclusive_cumsum(boundaries_df, ["line_no"], "ends", "records_before")
        .groupBy("file_name", "records_before")
        .agg(
            array_join(collect_ordered_list("line_text", "line_no"), "\n").alias("text")
        )
        .select(
            (col("records_before") + 1).alias("record_no"),
            _strip_carriage_return(col("text")).alias("record_text"),
        )
    )


def _with_quote_lookahead(lines: DataFrame) -> DataFrame:
    """Add ``closes_later``: whether the next unescaped quote on a later line is followed by a delimiter or line end."""
    line = col("line_text")
    reverse_order = {"line_no": -col("line_no"), "chunk": -col("chunk")}
    quote_flags = {
        "has_quote": line.rlike(f'^{_QUOTED_TEXT_PATTERN}"'),
        "closes": line.rlike(rf'^{_QUOTED_TEXT_PATTERN}"(?:;|\r?\z)'),
    }
    reversed_df = lines.withColumns(reverse_order | quote_flags)
    filled_df = forward_fill(
        reversed_df,
        "file_name",
        "line_no",
        "has_quote",
        "closes",
        "closes_later",
        inclusive=False,
    )
    return filled_df.withColumns(reverse_order).drop(*quote_flags)


def _strip_carriage_return(text: Column) -> Column:
    return regexp_replace(text, r"\r\z", "")
