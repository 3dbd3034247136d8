"""Strict date parsing and calendar features for ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import month, weekday, when, year

FRIDAY = 5
SATURDAY = 6

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column) -> Column:
    """Parse a valid date in exactly ``yyyy-MM-dd`` format, returning null for anything else."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def iso_weekday(date_col: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1


def calendar_columns(
    date_col: Column, weekend_start: int = FRIDAY
) -> dict[str, Column]:
    """Return month, year, day-of-week and weekday flag columns. The viewing weekend starts on Friday by default."""
    return {
        "rating_month": month(date_col),
        "rating_year": year(date_col),
        "rating_weekday": iso_weekday(date_col),
        "is_weekday": iso_weekday(date_col) < weekend_start,
    }
