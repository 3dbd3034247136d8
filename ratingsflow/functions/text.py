"""String trimming, genre label parsing and word tokenization."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract_all,
    split,
)

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"
LABEL_SEPARATOR = "|"

# A word is a sequence of two or more Unicode letters, numbers or underscores.
_WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def labels(text: Column | str) -> Column:
    """Split a ``Drama|War`` string into non-empty, untrimmed labels, keeping duplicates. Null yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), "\\" + LABEL_SEPARATOR), "")


def words(text: Column | str) -> Column:
    """Tokenize the full text into lowercase words, keeping duplicates. Null yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)


def contains_any(text: Column | str, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any keyword as a case-insensitive substring. Null yields false."""
    has_match = reduce(
        or_, [lower(text).contains(keyword.lower()) for keyword in keywords], lit(False)
    )
    return coalesce(has_match, lit(False))


def seeded_digest(seed: int, *values: Column | str) -> Column:
    """Return the hex MD5 of ``seed:value:...``, a pseudorandom value that is stable across partitioning and retries."""
    return md5(concat_ws(":", lit(str(seed)), *values))
