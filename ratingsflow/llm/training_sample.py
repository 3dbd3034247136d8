"""Deterministic, size-bounded sampling of labelled texts for training a classifier."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    least,
    lit,
    make_valid_utf8,
    octet_length,
)

from ratingsflow.llm.corpus import join_on_row_key, row_key_columns, text_or_empty
from ratingsflow.runtime import create_small_df, stage

MAX_LABELS = 256

_OVERSAMPLE_ROWS = 50


@dataclass(frozen=True)
class TrainingSample:
    """Sampled texts. Text ``i`` has label ``labels[classes[i]]``; ``totals`` counts all distinct texts per label."""

    texts: list[bytes]
    classes: np.ndarray
    labels: list
    totals: np.ndarray


def select_text_sizes(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return docs.select(
        *row_key_columns(), octet_length(text_or_empty()).alias("size"), *extra_columns
    )


def draw_stratified_sample(
    docs: DataFrame, labelled_sizes: DataFrame, max_rows: int, max_bytes: int
) -> TrainingSample:
    """Sample distinct, non-empty, untruncated texts in hash order, splitting the limits equally between labels.

    ``labelled_sizes`` is the output of ``select_text_sizes`` with a ``label`` column. Only the sampled texts are
    shuffled or collected.
    """
    valid_rows = labelled_sizes.where(col("label").isNotNull() & (col("size") > 0))
    distinct = stage(
        valid_rows.groupBy("label", "text_hash", "size").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    label_counts = distinct.groupBy("label").count().take(MAX_LABELS + 1)
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"A classifier takes at most {MAX_LABELS} labels.")
    totals = dict(sorted(label_counts))
    sampled_keys = _limit_per_label(
        distinct, *(limit // max(len(totals), 1) for limit in (max_rows, max_bytes))
    )
    texts = docs.select(
        *row_key_columns(),
        make_valid_utf8(text_or_empty()).cast("binary").alias("text"),
    )
    table = (
        join_on_row_key(texts, broadcast(sampled_keys), "inner")
        .select("label", "text_hash", "text")
        .distinct()
        .toArrow()
    )
    table, labels = table.sort_by(
        [("label", "ascending"), ("text_hash", "ascending")]
    ), list(totals)
    classes = np.array(
        [labels.index(label) for label in table["label"].to_pylist()], np.int64
    )
    return TrainingSample(
        table["text"].to_pylist(), classes, labels, np.array(list(totals.values()))
    )


def _limit_per_label(distinct: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Select each label's first texts by hash, up to ``max_rows`` and ``max_bytes``.

    Large texts are considered last so they do not use up the byte budget. Hashes are uniformly distributed, so a hash
    cutoff can be estimated from each label's totals, which avoids sorting all of its rows.
    """
    eligible = distinct.where(col("size") <= max_bytes)
    target_rows = least(lit(max_rows), max_bytes / avg("size"))
    fractions = eligible.groupBy("label").agg(
        ((2 * target_rows + _OVERSAMPLE_ROWS) / count("*")).alias("reach")
    )
    candidates = eligible.join(broadcast(fractions), "label").where(
        col("text_hash") / 2.0**64 + 0.5 <= col("reach")
    )
    selected = []
    rows_by_label = Counter()
    bytes_by_label = Counter()
    for row in sorted(
        candidates.select(*distinct.columns).collect(),
        key=lambda row: (row.size > max_bytes / 8, row.text_hash),
    ):
        if (
            rows_by_label[row.label] < max_rows
            and bytes_by_label[row.label] + row.size <= max_bytes
        ):
            selected.append(row)
            rows_by_label[row.label] += 1
            bytes_by_label[row.label] += row.size
    return create_small_df(distinct.sparkSession, selected, distinct.schema.toDDL())
