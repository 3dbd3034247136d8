"""Removing lines that an earlier document already has, with built-in functions only.

Documents pass through a ``LineIndex`` in batches of rising ids. A whole corpus can be given at once, and later
deliveries can go on with the same index.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from ratingsflow.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    packed,
    row_key_columns,
    text_or_empty,
)
from ratingsflow.llm.line_index import LINE_HASH_COLUMNS, LineIndex
from ratingsflow.runtime import stage, union_all

_MAX_DOC_ID = (1 << 63) - 1


def dedupe_lines(
    docs: DataFrame,
    min_length: int = 10,
    batches: int = 4,
    index: LineIndex | None = None,
    first_batch: int = 0,
) -> DataFrame:
    """``doc_id, n_lines, n_dropped`` and the remaining ``text`` of every row.

    A line's key is the line without ASCII white space at its ends and with A-Z lower-cased. A key of ``min_length`` or
    more characters stays only in the smallest id that has it, there as often as it occurs. Keys are compared by a
    128-bit hash. A null or empty text is one empty line. Rows that share an id are one document, and those with a
    null id are the last document.

    The rows take the batch numbers from ``first_batch`` on. Lines that ``index`` has from earlier batches are dropped.
    """
    cleaned = _remove_duplicate_lines(
        docs.select("doc_id", "text"), min_length, batches, index, first_batch
    )
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 10,
    batches: int = 4,
    index: LineIndex | None = None,
    first_batch: int = 0,
) -> DataFrame:
    """All rows and columns, with the texts that ``dedupe_lines`` leaves; a null text stays null."""
    text = when(col("row.text").isNotNull(), col("text"))
    cleaned = _remove_duplicate_lines(docs, min_length, batches, index, first_batch)
    return cleaned.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _remove_duplicate_lines(
    docs: DataFrame,
    min_length: int,
    batches: int,
    index: LineIndex | None,
    first_batch: int,
) -> DataFrame:
    index = index or LineIndex(docs.sparkSession)
    hashed = stage(_hash_lines(docs, min_length))
    added = [
        index.add(
            number,
            hashed.where(in_batch)
            .groupBy(*LINE_HASH_COLUMNS)
            .agg(F.min("owner").alias("owner")),
        )
        for number, in_batch in enumerate(
            _build_id_range_filters(hashed, batches), first_batch
        )
    ]
    # The document is part of this join's key, so a line that stands in every document is no hot key.
    foreign = hashed.join(union_all(added), [*LINE_HASH_COLUMNS, "owner"], "anti")
    losses = foreign.groupBy(*ROW_KEY).agg(collect_set("number").alias("dropped"))

    lines = split(coalesce(col("row.text").cast("string"), lit("")), "\n")
    rows = join_on_row_key(packed(docs), losses).withColumns(
        {"lines": lines, "dropped": coalesce("dropped", array())}
    )
    kept = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return rows.select(
        "doc_id",
        "row",
        size("lines").cast("bigint").alias("n_lines"),
        size("dropped").cast("bigint").alias("n_dropped"),
        array_join(transform(kept, lambda number: col("lines")[number]), "\n").alias(
            "text"
        ),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = docs.select(*row_key_columns(), text_or_empty().alias("text"))
    lines = lines.select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("number", "line")
    )
    stripped = lines.withColumn("line", btrim("line", lit(string.whitespace)))
    # lower() is much quicker than translate(), but it would also change letters beyond ASCII.
    key = when(octet_length("line") == length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        stripped.where(length("line") >= min_length)
        .withColumn("key", key)
        .select(
            *ROW_KEY,
            "number",
            xxhash64("key").alias("hash_high"),
            xxhash64(lit(1), "key").alias("hash_low"),
            coalesce("doc_id", lit(_MAX_DOC_ID)).alias("owner"),
        )
    )


def _build_id_range_filters(hashed: DataFrame, batches: int) -> list[Column]:
    """Conditions that cut the lines into about equal batches of rising ids. Any cuts give the same result."""
    if batches < 1:
        raise ValueError("There must be at least one batch.")
    shares = [(number + 1) / batches for number in range(batches)]
    quantiles = (
        hashed.agg(percentile_approx("owner", shares, 1_000)).first()[0]
        or [0] * batches
    )
    reached = [lit(False), *(col("owner") <= cut for cut in quantiles[:-1]), lit(True)]
    return [~before & upto for before, upto in zip(reached, reached[1:])]
