"""Lenient number parsing and arithmetic: invalid input becomes null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, replace, rint, sqrt, try_divide, when

_INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
_DECIMAL_PATTERN = (
    r"^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*\z"
)

# Round scores to this many decimals so that floating-point summation order cannot change a ranking.
RANKING_DECIMALS = 9


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed ASCII integer that fits ``data_type``, ignoring surrounding whitespace."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_number(text: Column, decimal_comma: bool = False) -> Column:
    """Parse a finite decimal number with optional sign and exponent."""
    if decimal_comma:
        text = replace(text, lit(","), lit("."))
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null when ``total`` is zero."""
    return try_divide(part * 100.0, total)


def round_for_ranking(score: Column) -> Column:
    """Return a sort key that treats scores equal to ``RANKING_DECIMALS`` decimal places as ties."""
    return rint(score * 10.0**RANKING_DECIMALS)


def root_mean_square(error: Column) -> Column:
    """Aggregate errors into the root mean squared error (RMSE), ignoring nulls."""
    return sqrt(avg(F.pow(error, 2)))
