"""Aggregations for the catalogue charts: histograms, density curves and most frequent values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from ratingsflow.functions.numbers import percent
from ratingsflow.functions.text import labels
from ratingsflow.operators.ordering import top_n_rows
from ratingsflow.runtime import union_all

# Beyond this many bandwidths from its centre, a Gaussian kernel underflows to zero in double precision.
_KERNEL_CUTOFF = 39
_EDGE_TOLERANCE = 1e-9


def _value_counts(df: DataFrame, series_col: str) -> DataFrame:
    return (
        df.where(isnotnull("value"))
        .groupBy(series_col, "value")
        .agg(count("*").alias("rows"))
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*(col(name).cast("double") for name in columns)).unpivot(
        [], None, "column_name", "value"
    )


def numeric_histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 50
) -> DataFrame:
    """Count movies in equal-width bins for each column, including empty bins.

    Each bin includes its lower edge, and the last bin also includes the maximum. A constant column has a single bin.
    """
    values = _unpivot_columns(df, columns).where(isnotnull("value"))
    ranges = values.groupBy("column_name").agg(
        F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
    )
    low = col("low")
    span = col("span")
    index = col("bin_index")
    raw_index = coalesce(
        floor(try_divide(bins * (col("value") - low), span) + _EDGE_TOLERANCE), lit(0)
    )
    binned = values.join(broadcast(ranges), "column_name").select(
        *ranges.columns,
        least(raw_index, lit(bins - 1)).cast("int").alias("bin_index"),
        lit(1).alias("rows"),
    )
    all_bins = explode(sequence(lit(0), when(span > 0, bins - 1).otherwise(0)))
    return (
        binned.unionByName(
            ranges.select("*", all_bins.alias("bin_index"), lit(0).alias("rows"))
        )
        .groupBy(*ranges.columns, "bin_index")
        .agg(F.sum("rows").alias("movie_count"))
        .select(
            "column_name",
            "bin_index",
            (low + index * span / bins).alias("bin_low"),
            (low + (index + 1) * span / bins).alias("bin_high"),
            "movie_count",
        )
    )


def numeric_density(
    df: DataFrame, columns: Sequence[str], points: int = 200
) -> DataFrame:
    """Compute a kernel density estimate for each column between its minimum and maximum."""
    return _estimate_kernel_density(
        _unpivot_columns(df, columns),
        "column_name",
        points,
        F.min("value"),
        F.max("value"),
    )


def genre_density(
    movies: DataFrame,
    column: str,
    top_n: int = 10,
    x_range: tuple[float, float] = (-2.0, 10.0),
    points: int = 200,
) -> DataFrame:
    """Estimate a numeric column's density for each of the ``top_n`` genres, over a shared range for comparison."""
    values = movies.select(
        explode(labels("genres")).alias("genre"), col(column).alias("value")
    )
    top_genres = [row.genre for row in top_labels(movies, top_n).collect()]
    return _estimate_kernel_density(
        values.where(col("genre").isin(top_genres)), "genre", points, *map(lit, x_range)
    )


def _estimate_kernel_density(
    df: DataFrame, series_col: str, points: int, low: Column, high: Column
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's bandwidth for a fixed number of series.

    Each distinct value contributes only to grid points within the kernel cutoff. Series with zero variance are
    omitted, and densities below 1e-12 are reported as 0.
    """
    series_stats = (
        df.groupBy(series_col)
        .agg(
            count("value").alias("n"),
            (stddev_samp("value") * F.pow(count("value"), -0.2)).alias("bandwidth"),
            low.alias("low"),
            (high - low).alias("span"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
        .where(col("varies") & (col("bandwidth") > 0))
    )
    value = col("value")
    bandwidth = col("bandwidth")
    max_index = points - 1
    x = col("low") + col("point_index") * col("span") / max_index

    def to_grid_index(coordinate: Column) -> Column:
        index = floor((coordinate - col("low")) / col("span") * max_index)
        return greatest(lit(0), least(index, lit(max_index))).cast("int")

    support = sequence(
        to_grid_index(value - _KERNEL_CUTOFF * bandwidth),
        to_grid_index(value + _KERNEL_CUTOFF * bandwidth),
    )
    kernel_sums = (
        _value_counts(df, series_col)
        .join(broadcast(series_stats), series_col)
        .withColumn("point_index", explode(support))
        .groupBy(series_col, "point_index")
        .agg(
            F.sum(col("rows") * exp(-F.pow((x - value) / bandwidth, 2) / 2)).alias(
                "mass"
            )
        )
    )
    density = col("mass") / (col("n") * bandwidth * math.sqrt(2 * math.pi))
    return (
        series_stats.withColumn(
            "point_index", explode(sequence(lit(0), lit(max_index)))
        )
        .join(broadcast(kernel_sums), [series_col, "point_index"], "left")
        .select(
            series_col,
            "point_index",
            x.alias("x"),
            when(density >= 1e-12, density).otherwise(0.0).alias("density"),
        )
    )


def _rank_by_frequency(
    df: DataFrame, column: str, count_col: str, top_n: int
) -> DataFrame:
    counts = (
        df.where(isnotnull(column)).groupBy(column).agg(count("*").alias(count_col))
    )
    share = percent(col(count_col), F.sum(count_col).over(Window.partitionBy()))
    return top_n_rows(counts, [desc(count_col), column], top_n).select(
        "rank", column, count_col, share.alias("share_pct")
    )


def top_labels(movies: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequent genre labels, each with its share of the top-N total."""
    return _rank_by_frequency(
        movies.select(explode(labels("genres")).alias("genre")),
        "genre",
        "label_count",
        top_n,
    )


def top_values(
    movies: DataFrame, columns: Sequence[str], top_n: int = 10, name: str = "value"
) -> DataFrame:
    """Return the ``top_n`` most frequent unsplit values of each column, each with its share of the top-N total."""
    return union_all(
        _rank_by_frequency(
            movies.select(col(column).alias(name)), name, "movie_count", top_n
        ).select(lit(column).alias("column_name"), "*")
        for column in columns
    )


def summarize_vote_bands(movies: DataFrame) -> DataFrame:
    """Compute mean popularity and vote count per one-point band of vote average.

    This reveals when extreme averages are based on few votes.
    """
    return (
        movies.where(isnotnull("vote_average"))
        .groupBy(floor("vote_average").alias("vote_band"))
        .agg(
            count("*").alias("movie_count"),
            avg("popularity").alias("avg_popularity"),
            avg("vote_count").alias("avg_vote_count"),
        )
    )
