"""Sampling and train/test splits based on a seeded hash, deterministic across runs, retries and clusters."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from ratingsflow.functions.text import seeded_digest
from ratingsflow.operators.ordering import top_n_rows
from ratingsflow.runtime import stage

SEED = 42
TRAIN_FRACTION = 0.8


def sample_keys(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` distinct non-null ``key`` values with their ``rank``. Smaller samples are prefixes of larger ones."""
    return top_n_rows(
        df.select(key).dropna().distinct(), [seeded_digest(seed, key), key], size
    )


def is_training_row(train_fraction: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """Return whether a rating is in the training set. Duplicate customer-movie pairs share a split to avoid leakage."""
    if not 0 < train_fraction < 1:
        raise ValueError(
            f"The training share must lie between 0 and 1, not {train_fraction}"
        )
    threshold = min(ceil(train_fraction * 16**8), 16**8 - 1)
    return seeded_digest(seed, "customer_id", "movie_id") < f"{threshold:08x}"


def with_split_label(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column, either ``train`` or ``test``."""
    return ratings.withColumn(
        "split", when(is_training_row(train_fraction, seed), "train").otherwise("test")
    )


def split_ratings(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets as ``customer_id, movie_id, rating``.

    Both are read many times, so the three columns are staged and each hash is computed only once.
    """
    labelled_df = with_split_label(
        ratings.select("customer_id", "movie_id", "rating"), train_fraction, seed
    )
    staged_df = stage(labelled_df)
    return tuple(
        staged_df.where(col("split") == split).drop("split")
        for split in ("train", "test")
    )
