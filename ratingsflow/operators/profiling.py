"""Column profiling for any table: missing values, zeros, exact summary statistics and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline_outer,
    isnan,
    isnull,
    lit,
    regr_count,
    sqrt,
    struct,
    try_divide,
    when,
)

from ratingsflow.functions.numbers import percent
from ratingsflow.operators.ordering import with_exclusive_cumsum
from ratingsflow.runtime import create_small_df

_QUARTILES = {"p25": 1, "p50": 2, "p75": 3}


def aggregate_rows(df: DataFrame, row_specs: Sequence[dict[str, Column]]) -> DataFrame:
    """Compute all aggregates in one pass and return one row per entry of ``row_specs``."""
    structs = [
        struct(*(value.alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return df.agg(array(*structs).alias("rows")).select(inline_outer("rows"))


def _missing_count_aggregates(df: DataFrame) -> list[dict[str, Column]]:
    return [
        {
            "column_name": lit(name),
            "row_count": count("*"),
            "missing_count": count_if(
                isnull(name) | isnan(name)
                if dtype in ("float", "double")
                else isnull(name)
            ),
        }
        for name, dtype in df.dtypes
    ]


def null_counts(df: DataFrame) -> DataFrame:
    """Return the row count and the number of null or NaN values for each column."""
    return aggregate_rows(df, _missing_count_aggregates(df))


def zero_null_profile(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Extend ``null_counts`` with the percentage missing and, for ``measures``, of zeros, which often mean unknown."""
    row_specs = [
        {
            **spec,
            "missing_pct": percent(spec["missing_count"], spec["row_count"]),
            "zero_pct": percent(
                count_if(col(name) == 0) if name in measures else lit(None),
                spec["row_count"],
            ),
        }
        for name, spec in zip(df.columns, _missing_count_aggregates(df))
    ]
    return aggregate_rows(df, row_specs)


def correlations(
    df: DataFrame, measures: Sequence[str], count_col: str = "row_count"
) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures where both are non-null; null if either is constant."""

    def pearson_corr(a: str, b: str) -> Column:
        not_null_filter = f"FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
        both_vary = " AND ".join(
            f"min({name}) {not_null_filter} < max({name}) {not_null_filter}"
            for name in (a, b)
        )
        # Avoid corr(), which can divide by zero even when wrapped in a condition.
        ratio = f"try_divide(regr_sxy({a}, {b}), sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))"
        return expr(f"if({both_vary}, {ratio}, NULL)")

    row_specs = [
        {
            "measure_a": lit(a),
            "measure_b": lit(b),
            count_col: regr_count(a, b),
            "correlation": pearson_corr(a, b),
        }
        for a, b in combinations(sorted(measures), 2)
    ]
    return aggregate_rows(df, row_specs)


def value_counts(
    df: DataFrame, columns: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Count the values of integer or boolean columns, nulls included, as ``column_name, value, rows``.

    If ``weight`` is given, it is summed instead of counting each row once.
    """
    numeric_df = df.select(
        *(col(name).cast("bigint") for name in columns),
        lit(1 if weight is None else weight).alias("_rows"),
    )
    unpivoted_df = numeric_df.unpivot("_rows", None, "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.sum("_rows").alias("rows")
    )


def describe_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample stddev, min, max and exact nearest-rank quartiles of integer or boolean columns."""
    return describe_value_counts(value_counts(df, columns), columns)


def describe_value_counts(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``describe_table`` statistics from the output of ``value_counts``.

    The cumulative sum is range-partitioned, so a column of unique ids never ends up in a single task.
    """
    names_df = create_small_df(
        counts_df.sparkSession, enumerate(columns), "column int, column_name string"
    )
    counts_df = counts_df.join(broadcast(names_df), "column_name").drop("column_name")
    cumulative_df = with_exclusive_cumsum(
        counts_df, ["column", asc_nulls_last("value")], "rows", "before"
    )
    value, frequency = col("value"), col("rows")
    non_null_count = coalesce(F.sum(when(value.isNotNull(), frequency)), lit(0))
    totals_df = cumulative_df.groupBy("column").agg(
        non_null_count.alias("n"),
        F.sum(frequency).alias("row_count"),
        try_divide(
            F.sum(value.cast("decimal(19,0)") * frequency).cast("double"),
            non_null_count,
        ).alias("mean"),
    )
    start_index = col("before") - col("column") * col("row_count")

    def quartile(q: int) -> Column:
        index = expr(f"({q} * (n - 1) + 2) div 4")
        return F.max(
            when((start_index <= index) & (index < start_index + frequency), value)
        )

    sum_of_squares = F.sum(frequency * F.pow(value - col("mean"), 2))
    summary_df = (
        cumulative_df.join(broadcast(totals_df), "column")
        .groupBy("column", "n", "row_count", "mean")
        .agg(
            when(col("n") > 1, sqrt(try_divide(sum_of_squares, col("n") - 1))).alias(
                "std"
            ),
            F.min(value).alias("min_value"),
            *(quartile(q).alias(name) for name, q in _QUARTILES.items()),
            F.max(value).alias("max_value"),
        )
    )
    return names_df.join(broadcast(summary_df), "column", "left").select(
        "column_name",
        coalesce("n", lit(0)).alias("value_count"),
        coalesce(col("row_count") - col("n"), lit(0)).alias("null_count"),
        "mean",
        "std",
        "min_value",
        *_QUARTILES,
        "max_value",
    )
